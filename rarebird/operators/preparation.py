"""Raw transactions to a prepared dataset variant.

valid records -> one per id -> optional class balance -> dense id by label
descending then txn_id -> scaled components.  Four variants exist:
1 balanced + min-max, 2 balanced + z-score, 3 full + min-max, 4 full + z-score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebird.operators.caching import stored
from rarebird.operators.cleaning import dedup_by_key, valid_condition, valid_transactions
from rarebird.operators.features import assemble_features
from rarebird.operators.sampling import add_row_index, label_desc_order, undersample, undersample_condition
from rarebird.operators.ordered import buckets_for_rows
from rarebird.operators.scaling import MINMAX, ZSCORE, apply_scaler, fit_scaler, scaler_aggregates
from rarebird.sources.tables import COMPONENTS

PREPARED_COLUMNS = ["id", "txn_id", "time", *COMPONENTS, "amount", "label"]

# Variant code -> (balanced, scaling).
VARIANTS = {1: (True, MINMAX), 2: (True, ZSCORE), 3: (False, MINMAX), 4: (False, ZSCORE)}


def scaled_columns(scaling: str) -> list[str]:
    """Min-max scales the components only; z-scoring also scales the amount."""
    return list(COMPONENTS) if scaling == MINMAX else [*COMPONENTS, "amount"]


def valid_base(raw: DataFrame) -> DataFrame:
    """Valid records, one per id, projected to the columns preparation keeps."""
    return valid_transactions(raw).select("txn_id", "time", *COMPONENTS, "amount", "label")


def balanced_records(raw: DataFrame) -> DataFrame:
    """The valid records that balancing keeps, one per id.

    The cut is found on ids and labels alone and applied to the raw rows
    before they are de-duplicated: copies of a record share both, so only
    the kept records are shuffled at full width.
    """
    ids = dedup_by_key(raw.where(valid_condition()).select("txn_id", "label"))
    return valid_base(raw.where(undersample_condition(stored(ids, "transaction_labels"))))


def prepare(raw: DataFrame, balance: bool = True, scaling: str = MINMAX) -> DataFrame:
    """One prepared variant of raw transactions (statistics over the output rows)."""
    kept = kept_rows(raw, balance)
    n, stats = kept_statistics(kept, [scaling])
    return scale_numbered(number_kept(kept, n), stats[scaling], scaling)


def kept_rows(raw: DataFrame, balance: bool = True) -> DataFrame:
    """The rows a variant keeps: the balanced sample, or every valid record.

    They feed several passes (statistics, quantiles, cell counts, numbering),
    so they are stored once instead of being derived again for each.
    """
    return stored(balanced_records(raw) if balance else valid_base(raw), "kept_transactions")


def kept_statistics(kept: DataFrame, scalings) -> tuple[int, dict]:
    """Row count and each scaling's one-row statistics table, from one aggregation over the kept rows.

    Only the count and two numbers per scaled column reach the driver; each
    statistics table is rebuilt from them as a one-row local table.
    """
    scalings = list(dict.fromkeys(scalings))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, sc in enumerate(scalings):
        aggs += scaler_aggregates(scaled_columns(sc), sc, prefix=f"_s{i}_")
    row = kept.agg(*aggs).first()
    spark = kept.sparkSession
    stats = {}
    for i, sc in enumerate(scalings):
        cols = scaled_columns(sc)
        names = [f"{c}__{x}" for c in cols for x in ("a", "b")]
        schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
        values = tuple(None if row[f"_s{i}_{n}"] is None else float(row[f"_s{i}_{n}"]) for n in names)
        stats[sc] = spark.createDataFrame([values], schema)
    return int(row["_rows"]), stats


def number_kept(kept: DataFrame, rows: int) -> DataFrame:
    """Kept rows with the dense id (label descending, then txn_id), buckets sized for ``rows`` rows."""
    return add_row_index(kept, label_desc_order(), id_col="id", num_buckets=buckets_for_rows(rows))


def scale_numbered(numbered: DataFrame, stats: DataFrame, scaling: str = MINMAX) -> DataFrame:
    """Scale numbered rows with a fitted statistics table (numbering does not change the rows)."""
    cols = scaled_columns(scaling)
    return apply_scaler(numbered, stats, cols, scaling).select(*PREPARED_COLUMNS)


def training_fitted_sides(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assembled (train, test) rows, balanced and min-max scaled by what the training side alone shows.

    Both hold valid transactions, one per id.  Training rows are undersampled;
    test rows stay as they are but for the scaling, whose two numbers per
    component come to the driver as one row.
    """
    balanced = undersample(train)
    fitted = fit_scaler(balanced, COMPONENTS, MINMAX)
    stats = train.sparkSession.createDataFrame([fitted.first()], fitted.schema)
    return tuple(assemble_features(apply_scaler(side, stats, COMPONENTS, MINMAX)) for side in (balanced, test))


def with_variant(df: DataFrame, code: int) -> DataFrame:
    return df.select(F.lit(code).cast("int").alias("variant"), *df.columns)
