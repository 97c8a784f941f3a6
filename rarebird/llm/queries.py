"""Jobs over a folder of tables: each applies one operator to a whole table.

Tokenizer files are read from ``tokenizers``, a folder that every executor
sees; it defaults to the one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.llm.decontamination import find_benchmark_passages
from rarebird.llm.fill_middle import fill_in_middle, restored_text
from rarebird.llm.language import identify_language
from rarebird.llm.line_dedup import drop_boilerplate
from rarebird.llm.mixing import mix_sources
from rarebird.llm.ngram_join import near_duplicate_documents
from rarebird.llm.packing import pack_documents
from rarebird.llm.source_audit import source_divergence
from rarebird.llm.token_counts import count_tokens
from rarebird.llm.token_files import token_file_index
from rarebird.llm.toxicity import score_toxicity
from rarebird.llm.vector_dedup import near_duplicate_vectors
from rarebird.llm.vector_search import top_inner_products


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def ngram_jaccard_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id among its near copies."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return near_duplicate_documents(docs).select("doc_id", "n_shingles", "component_id")


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: doc_id, held_out, score, predicted and the spans of toxic words."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, _table(spark, base_dir, "labels")).drop("text")


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept."""
    return near_duplicate_vectors(_table(spark, base_dir, "embeddings")).select("vec_id", "n_links", "component_id", "kept")


def language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    return identify_language(docs).select("doc_id", "held_out", "lang_pred", "score")


def token_files(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, read back from its token file: doc_id, start, n_tokens and ids_crc32."""
    return token_file_index(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and over_limit."""
    return count_tokens(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats over its pages."""
    return drop_boilerplate(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken, the words the mix takes of it."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken")


def best_fit_packing(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per piece of a document: its ids' place and check sum, and its place in a training sequence."""
    return pack_documents(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def vector_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every 20th vector: query_id, rank, vec_id and score."""
    return top_inner_products(_table(spark, base_dir, "embeddings"))


def source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per language and source: how far the other sources are, and the ten terms that set it apart."""
    return source_divergence(_table(spark, base_dir, "documents"))


def fill_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: doc_id, n, form, prefix_chars, middle_chars and the hashes of its new and its restored text."""
    made = fill_in_middle(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return find_benchmark_passages(docs, _table(spark, base_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
