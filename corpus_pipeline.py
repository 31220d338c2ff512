"""Turn raw documents into a training mix, stage by stage.

Each stage reads what the one before it kept and writes what it keeps itself, so a stopped run
loses one stage at most. All but the last stage return the columns of ``documents``; the last adds
how often the mix repeats each document.

Every stage judges a document by its id, and one without an id by its text. Null and empty texts are
neither toxic, similar to others nor test items. An empty table gives an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import benchmark_matches
from strata.llm.mixing import mix_sources
from strata.llm.resampling import log_importance, resample
from strata.llm.similarity_join import near_duplicate_components
from strata.llm.storage import stored
from strata.llm.toxicity import fit_toxicity, score_toxicity
from strata.sources.workspace import checkpoint_root


def keep_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that resampling towards the good ones keeps."""
    drawn = resample(log_importance(_identified(docs), spark.read.parquet(f"{source_dir}/labels.parquet")))
    return _without(docs, drawn.where("not kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return _without(docs, score_toxicity(_identified(docs), model).where("predicted = 1"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Repeated rows become one."""
    groups = near_duplicate_components(_identified(docs)).groupBy("doc_id")
    groups = stored(groups.agg(F.min("component_id").alias("first_id"), F.count("*").alias("copies")))
    kept = _without(docs, groups.where("first_id < doc_id"))
    repeated = groups.where("copies > 1 and first_id = doc_id")
    if repeated.isEmpty():
        return kept
    ids = repeated.select(F.col("doc_id").alias("repeated_id"))
    copies = kept.join(ids, _identity(kept) == ids["repeated_id"], "left_semi").distinct()
    return _without(kept, repeated).unionByName(copies)


def drop_leaked(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no test item."""
    return _without(docs, benchmark_matches(_identified(docs), spark.read.parquet(f"{source_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the mix takes, with ``repeats``."""
    taken = mix_sources(_identified(docs)).where("repeats > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("repeats").alias("repeats"))
    return docs.join(taken, _identity(docs) == taken["taken_id"]).drop("taken_id")


def _identity(docs: DataFrame) -> Column:
    """The id of a document, or a negative number that its text gives if it has none."""
    return F.coalesce(docs["doc_id"], F.xxhash64(docs["text"]).bitwiseOR(F.lit(-(2**63))))


def _identified(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _identity(docs))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = rejected.select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(ids, _identity(docs) == ids["rejected_id"], "left_anti")


STAGES = [
    ("quality", keep_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("test items", drop_leaked),
    ("mix", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the stored training mix."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
