"""Ready-made jobs over a folder of Parquet tables: ``documents``, ``labels``, ``pages``, ``benchmark``.

Each is a function of ``(spark, source_dir)`` that applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_pairs import decode_ids, encode_texts
from strata.llm.collocations import mine_collocations
from strata.llm.decontamination import benchmark_matches
from strata.llm.language import fit_languages, identify_languages
from strata.llm.manifest import field_digest, prove_rows
from strata.llm.mixing import mix_sources
from strata.llm.recurrent_lm import score_documents
from strata.llm.resampling import log_importance, resample
from strata.llm.similarity_join import near_duplicate_components
from strata.llm.toxicity import fit_toxicity, score_toxicity
from strata.llm.url_rules import HostRule, filter_urls
from strata.llm.winnowing import edit_robustness

HOST_RULES = (
    HostRule("com", "/", "allow"),
    HostRule("example.com", "/en/", "block"),
    HostRule("www.example.com", "/en/", "allow"),
    HostRule("net", "/es/", "block"),
    HostRule("net", "/fr/", "block"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(folds: int, id_col: str = "doc_id") -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-edited text, with their likenesses."""
    return edit_robustness(_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page's URL by explicit rules, else by rules mined from the URLs they judge."""
    return filter_urls(_table(spark, source_dir, "pages"), HOST_RULES)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels."""
    docs = _table(spark, source_dir, "documents")
    model = fit_toxicity(docs, _table(spark, source_dir, "labels"), training=fold(4) != 2)
    return score_toxicity(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from four of five folds of the labelled documents."""
    docs = _table(spark, source_dir, "documents")
    found = identify_languages(docs, fit_languages(docs, training=fold(5) != 0))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test items found in the documents, whole or edited, with their alignment scores."""
    return benchmark_matches(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def quality_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log importance of every document towards the good ones, and whether resampling keeps it."""
    return resample(log_importance(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources at target weights takes."""
    mix = mix_sources(_table(spark, source_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "repeats", F.col("sources")[0].alias("source"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document, learned from four of five folds of the documents."""
    scored = score_documents(_table(spark, source_dir, "documents"), training=fold(5) != 1)
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's component of near duplicates (five-word shingles, Jaccard 0.75 or more)."""
    return near_duplicate_components(_table(spark, source_dir, "documents"))


def token_digests(spark: SparkSession, source_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes that they decode to.

    Without ``rank_path``, the ranks are those of the multilingual vocabulary in the folder TOKENIZER_DIR.
    """
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(_table(spark, source_dir, "documents"), rank_path), rank_path)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def tamper_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """A Merkle proof of every document, tried against a copy that lost its line breaks in half of them."""
    docs = _table(spark, source_dir, "documents")

    def leaf(text: Column) -> Column:
        return field_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    held = F.when(fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return prove_rows(docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), leaf(held).alias("claimed")))


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in the documents of each language."""
    return mine_collocations(_table(spark, source_dir, "documents"))
