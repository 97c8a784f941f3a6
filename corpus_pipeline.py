"""From raw documents to packed training sequences.

Documents without a language go, lines that a source repeats over its pages
are cut, one document of each group of near copies stays, the sources are mixed
to their target weights, and what the mix takes is packed into sequences.
Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.llm.language import UNDETERMINED, identify_language
from rarebird.llm.line_dedup import drop_boilerplate
from rarebird.llm.mixing import mix_sources
from rarebird.llm.ngram_join import near_duplicate_documents
from rarebird.llm.packing import pack_documents
from rarebird.llm.queries import tokenizer_file
from rarebird.llm.staging import written


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told: texts with letters, also when no labels say which language it is."""
    return identify_language(docs).filter(~F.col("lang_pred").eqNullSafe(UNDETERMINED)).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines their source repeats; n_chars follows the text."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies.

    Of rows that repeat a doc_id one stays, and of rows without one, which are
    in no group, one of each text.
    """
    kept = near_duplicate_documents(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(docs.columns)
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return kept  # the usual case, where no text has to be shuffled
    text = F.when(F.col("doc_id").isNull(), F.sha2(F.coalesce("text", F.lit("")), 256))
    return kept.withColumn("_text", text).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = mix_sources(docs).filter("copies > 0")
    return taken.withColumn("_turn", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", with_language),
    ("line dedup", without_boilerplate),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing sources to target weights", mixed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
