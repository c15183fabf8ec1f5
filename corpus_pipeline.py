"""Prepare a document corpus for training: filter, deduplicate, decontaminate, anonymise, mix.

``run(spark, folder)`` applies the stages to ``documents``. Each stage's result is
written as Parquet to the cluster's shared folder and read again by the next, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ivrlake.llm import leaks, mixing, near_copies, private_data, quality
from ivrlake.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the weighed quality rules reject."""
    measured = quality.measured(docs, into="_measures")
    model = quality.fit_quality(measured.select("_measures"), "_measures")
    return quality.judge(measured, model, measures="_measures").where("kept").select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    copies = near_copies.near_copy_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return leaks.mark_leaks(docs, items, into="_leaks").where(F.size("_leaks") == 0).select(*docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates."""
    key = spark.conf.get("ivrlake.surrogateKey", "ivrlake")
    return private_data.replace_private_data(docs, key).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Even out the sources; documents of small sources come more than once."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_copies),
    ("benchmark_leaks", drop_leaked),
    ("private_data", replace_private),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
