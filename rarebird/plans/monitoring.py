"""Jobs that tell how models would do, and how data changes, week after week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.functions.rates import safe_ratio
from rarebird.operators import grid as grids
from rarebird.operators.caching import cached, stored
from rarebird.operators.cleaning import dedup_by_key
from rarebird.operators.drift import distribution_distances
from rarebird.operators.outliers import mahalanobis_distances
from rarebird.operators.preparation import training_fitted_sides, valid_base
from rarebird.sources.tables import COMPONENTS, card_txn

WEEK_SECONDS = 604_800


def week_of(time: str = "time"):
    """Number of the week an event lies in, from 0 at the start of the time axis."""
    return F.floor(F.col(time) / WEEK_SECONDS).cast("int")


def component_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each component's and the amount's distribution in every later week from the first week's."""
    columns = [*COMPONENTS, "amount"]
    rows = dedup_by_key(card_txn(spark, base_dir)).select(week_of().alias("week"), *columns)
    return distribution_distances(rows, columns, "week")


def unusual_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each transaction's components lie from the usual, whatever its label, to find frauds of a new kind."""
    rows = dedup_by_key(card_txn(spark, base_dir).select("txn_id", *COMPONENTS).dropna())
    return mahalanobis_distances(stored(rows, "transaction_components"), COMPONENTS)


def walk_forward(valid: DataFrame, families=tuple(grids.FAMILIES)) -> DataFrame:
    """Each family trained on all earlier weeks and tested on the week that follows.

    ``valid`` holds valid transactions, one per id.  Balancing and scaling see
    the training weeks alone, so nothing of the tested week or later reaches a
    model.  A week is tested when the weeks before it hold both labels.  One
    row per family and tested week: training and test rows, confusion counts,
    sensitivity, fallout and precision.
    """
    spark = valid.sparkSession
    valid = stored(valid.withColumn("week", week_of()), "weekly_transactions")
    labels = {}
    for row in valid.select("week", "label").distinct().collect():
        labels.setdefault(row["week"], set()).add(row["label"])
    tested = [w for w in sorted(labels) if len(set().union(*[seen for week, seen in labels.items() if week < w])) == 2]
    splits = {w: training_fitted_sides(valid.where(F.col("week") < w), valid.where(F.col("week") == w)) for w in tested}
    with cached(*[train for train, _ in splits.values()]):
        sizes = [(w, train.count()) for w, (train, _) in splits.items()]
        trials = grids.shared_pass_trials(spark, splits, families, {f: grids.parameter_grid(f)[:1] for f in families})
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return spark.createDataFrame(trials, grids.TRIAL_SCHEMA).withColumnRenamed("repeat", "week").join(
        F.broadcast(spark.createDataFrame(sizes, "week int, train_n bigint")), "week"
    ).select("family", "week", "train_n", "n", "tp", "fp", "fn", "tn", safe_ratio(tp, tp + fn).alias("sensitivity"),
             safe_ratio(fp, fp + tn).alias("fallout"), safe_ratio(tp, tp + fp).alias("precision"))


def walk_forward_evaluation(spark: SparkSession, base_dir: str, families=tuple(grids.FAMILIES)) -> DataFrame:
    """How each family's first configuration would have done in live use, retrained every week."""
    return walk_forward(valid_base(card_txn(spark, base_dir)), families)


COMPONENT_DRIFT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM card_txn),
x AS (UNPIVOT (SELECT CAST(floor(time / {WEEK_SECONDS}) AS INTEGER) AS week, {", ".join(COMPONENTS)}, amount FROM d)
      ON {", ".join(COMPONENTS)}, amount INTO NAME component VALUE x),
weeks AS (SELECT DISTINCT CAST(floor(time / {WEEK_SECONDS}) AS INTEGER) AS week FROM d),
base AS (SELECT component, x FROM x WHERE week = (SELECT MIN(week) FROM weeks)),
later AS (SELECT component, week FROM (SELECT DISTINCT component FROM x), weeks WHERE week > (SELECT MIN(week) FROM weeks)),
points AS (
  SELECT l.component, l.week, b.x, 1 AS b, 0 AS w FROM later l JOIN base b USING (component)
  UNION ALL SELECT component, week, x, 0, 1 FROM x JOIN later USING (component, week)),
running AS (
  SELECT component, week, SUM(b) OVER upto AS cb, SUM(w) OVER upto AS cw,
         SUM(b) OVER (PARTITION BY component, week) AS nb, SUM(w) OVER (PARTITION BY component, week) AS nw
  FROM points WINDOW upto AS (PARTITION BY component, week ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT component, week, CAST(MAX(nb) AS BIGINT) AS baseline_rows, CAST(MAX(nw) AS BIGINT) AS rows,
       MAX(CASE WHEN nb > 0 AND nw > 0 THEN ABS(CAST(cb AS DOUBLE) / nb - CAST(cw AS DOUBLE) / nw) END) AS ks
FROM running GROUP BY component, week
"""
