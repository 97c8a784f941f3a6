"""Confusion counts and the textbook rates built from them (fraud = positive).

tp: label 1 predicted 1; fp: label 0 predicted 1; fn: label 1 predicted 0;
tn: label 0 predicted 0.  Rates are 0 on a zero denominator; test_error is
null when n is 0, and auc, the ROC area of hard predictions (balanced
accuracy), is null unless both labels occur.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarebird.functions.rounding import r4

COUNT_COLUMNS = ["n", "tp", "fp", "fn", "tn"]

# The eight confusion rates in report order, then the two summary figures.
RATE_COLUMNS = [
    "sensitivity",
    "fallout",
    "specificity",
    "miss_rate",
    "precision",
    "false_omission_rate",
    "npv",
    "false_discovery_rate",
    "test_error",
    "auc",
]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0 (null when either is null)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num.cast("double"), den.cast("double")))


def confusion_counts(label: Column, prediction: Column, weight: Column | None = None) -> list[Column]:
    """Aggregate expressions for n, tp, fp, fn, tn in one pass.

    ``prediction`` is read as fraud when it equals 1.  ``weight`` lets
    pre-aggregated rows (a count per pattern) contribute their multiplicity.
    """
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    fraud = prediction.cast("double") == F.lit(1.0)

    def cell(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, w).otherwise(F.lit(0).cast("bigint"))), F.lit(0).cast("bigint"))

    tp = cell((label == 1) & fraud)
    fp = cell((label == 0) & fraud)
    fn = cell((label == 1) & ~fraud)
    tn = cell((label == 0) & ~fraud)
    return [tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn")]


def with_n(df):
    """Add n = tp + fp + fn + tn in front of the four cells."""
    return df.withColumn("n", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("bigint"))


def rate_columns(rounded: bool = False, tp="tp", fp="fp", fn="fn", tn="tn", n: str | None = None) -> list[Column]:
    """The ten rates from count columns; ``rounded`` applies r4 (auc from unrounded rates).

    test_error divides by column ``n`` when given (a logged row count), else
    by the sum of the four cells.
    """
    tp_c, fp_c, fn_c, tn_c = (F.col(c) for c in (tp, fp, fn, tn))
    n = tp_c + fp_c + fn_c + tn_c if n is None else F.col(n)
    sens = safe_ratio(tp_c, tp_c + fn_c)
    spec = safe_ratio(tn_c, tn_c + fp_c)
    rates = {
        "sensitivity": sens,
        "fallout": safe_ratio(fp_c, fp_c + tn_c),
        "specificity": spec,
        "miss_rate": safe_ratio(fn_c, tp_c + fn_c),
        "precision": safe_ratio(tp_c, tp_c + fp_c),
        "false_omission_rate": safe_ratio(fn_c, fn_c + tn_c),
        "npv": safe_ratio(tn_c, tn_c + fn_c),
        "false_discovery_rate": safe_ratio(fp_c, tp_c + fp_c),
        "test_error": F.try_divide((fp_c + fn_c).cast("double"), n.cast("double")),
        "auc": F.when(((tp_c + fn_c) > 0) & ((tn_c + fp_c) > 0), (sens + spec) / F.lit(2.0)),
    }
    out = []
    for name in RATE_COLUMNS:
        expr = rates[name]
        if rounded:
            expr = r4(expr)
        out.append(expr.cast("double").alias(name))
    return out


def rate_sql(rounded: bool = False, prefix: str = "", n: str | None = None) -> str:
    """The same ten rates as SQL text over columns tp, fp, fn, tn (for reference queries)."""
    p = prefix

    def ratio(num: str, den: str) -> str:
        return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"

    tp, fp, fn, tn = f"{p}tp", f"{p}fp", f"{p}fn", f"{p}tn"
    total = f"{tp} + {fp} + {fn} + {tn}" if n is None else f"{p}{n}"
    sens = ratio(tp, f"{tp} + {fn}")
    spec = ratio(tn, f"{tn} + {fp}")
    exprs = {
        "sensitivity": sens,
        "fallout": ratio(fp, f"{fp} + {tn}"),
        "specificity": spec,
        "miss_rate": ratio(fn, f"{tp} + {fn}"),
        "precision": ratio(tp, f"{tp} + {fp}"),
        "false_omission_rate": ratio(fn, f"{fn} + {tn}"),
        "npv": ratio(tn, f"{tn} + {fn}"),
        "false_discovery_rate": ratio(fp, f"{tp} + {fp}"),
        "test_error": (
            f"CASE WHEN ({total}) = 0 THEN NULL "
            f"ELSE CAST({fp} + {fn} AS DOUBLE) / CAST({total} AS DOUBLE) END"
        ),
        "auc": f"CASE WHEN ({tp} + {fn}) > 0 AND ({tn} + {fp}) > 0 THEN (({sens}) + ({spec})) / 2.0 END",
    }
    parts = []
    for name in RATE_COLUMNS:
        e = exprs[name]
        if rounded:
            e = f"FLOOR(({e}) * 10000.0 + 0.5) / 10000.0"
        parts.append(f"CAST({e} AS DOUBLE) AS {name}")
    return ",\n       ".join(parts)
