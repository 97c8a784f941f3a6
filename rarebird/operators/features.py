"""Projection of transactions to what classifiers take: id, feature vector, label.

Features are the 28 anonymised components in order; time and amount ride
along in the table but are not features.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.sources.tables import COMPONENTS


def assemble_features(df: DataFrame, key: str = "txn_id", label: str = "label", columns=COMPONENTS,
                      output: str = "features") -> DataFrame:
    """id, a dense ML vector of ``columns`` and the label (rows with a null feature fail, as in Spark ML)."""
    assembler = VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")
    return assembler.transform(df.select(key, *columns, label)).select(key, output, label)


def features_array(df: DataFrame, key: str = "txn_id", label: str = "label", columns=COMPONENTS) -> DataFrame:
    """The same projection with the features as array<double>, for inspection and export."""
    return df.select(key, F.array(*[F.col(c).cast("double") for c in columns]).alias("features"),
                     F.col(label).cast("int").alias(label))
