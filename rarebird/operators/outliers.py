"""How unusual rows are, without labels."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.operators.features import assemble_features


def mahalanobis_distances(df: DataFrame, columns, key: str = "txn_id") -> DataFrame:
    """(key, distance): the Mahalanobis distance of each row's ``columns`` from their mean over all rows.

    ``columns`` hold no nulls.  Rows are turned to their principal components,
    where the squared distance is the sum of squares over variances; directions
    without variance count for nothing, as with a pseudo-inverse.  Means and
    variances come from two passes over the rows and don't grow with them.
    """
    columns = list(columns)
    moments = df.agg(F.count(F.lit(1)), *[F.avg(c) for c in columns], *[F.var_samp(c) for c in columns]).first()
    n, means, variances = moments[0], moments[1:len(columns) + 1], moments[len(columns) + 1:]
    if n < 2 or not sum(variances):
        return df.select(key, F.lit(0.0).alias("distance"))
    # equal spreads keep the directions of small components exact
    scaled = df.select(key, F.lit(0).alias("label"), *[
        (((F.col(c) - m) / v ** 0.5) if v else F.lit(0.0)).alias(c) for c, m, v in zip(columns, means, variances)])
    rows = assemble_features(scaled, key, columns=columns)
    model = PCA(k=len(columns), inputCol="features", outputCol="turned").fit(rows)
    spreads = [share * sum(v > 0 for v in variances) for share in model.explainedVariance]
    weights = F.array(*[F.lit(1 / s if s > 1e-12 * len(columns) else 0.0) for s in spreads])
    squares = F.zip_with(vector_to_array("turned"), weights, lambda x, w: x * x * w)
    return model.transform(rows).select(key, F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)).alias("distance"))
