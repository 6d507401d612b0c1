"""Turn raw documents into a training mix, one written stage after the other.

Good documents are kept, boilerplate lines dropped, one document of each group
of near-duplicates kept, documents with benchmark items removed, and sources
mixed to target weights.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.decontaminate import benchmark_leaks
from dimflow.llm.line_templates import drop_recurring_lines
from dimflow.llm.mixture import mix_sources
from dimflow.llm.near_duplicates import BROADCAST_IDS, near_duplicates
from dimflow.llm.quality import ACCEPT, learn_quality, quality_score
from dimflow.sources.files import scratch_root


def free_disk(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished stages, which it does when both sides of the driver forget their frames."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model fitted to ``labels`` rejects; NULL and empty texts are scored, too."""
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= ACCEPT)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines whose template recurs across documents; ``n_chars`` follows the text."""
    return (drop_recurring_lines(docs).drop("dropped_lines")
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows are told apart by id and text together, so different texts under one
    id, or without an id, are judged apart. Of equal rows one stays.
    """
    free_disk(spark)
    own = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    rows = own.groupBy("__row").agg(F.min("doc_id").alias("id"), F.count("*").alias("times"))
    groups = near_duplicates(own, id_column="__row").select("__row", "component_id").distinct().join(rows, "__row").checkpoint()
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "__row")).alias("first"))
    extra = _ids(groups.join(first.select("first.__row"), "__row", "left_anti"))
    repeated = _ids(groups.where("times > 1"))
    kept = own.join(extra, "__row", "left_anti")
    once = kept.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
    return kept.join(repeated, "__row", "left_anti").unionByName(once).select(*docs.columns)


def _ids(rows: DataFrame) -> DataFrame:
    """The distinct ``__row`` of ``rows``; if few enough, they are broadcast, so that no text is shuffled."""
    ids = rows.select("__row").distinct().checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``; rows with a NULL id go by their text."""
    free_disk(spark)
    own = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    leaks = benchmark_leaks(own, spark.read.parquet(f"{folder}/benchmark.parquet"), id_column="__row")
    return own.join(_ids(leaks), "__row", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, a row for every time; ``copy`` counts from 1."""
    free_disk(spark)
    return (mix_sources(docs).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*docs.columns, "size", "target", "copy"))


STAGES = [
    ("quality", keep_good_documents),
    ("boilerplate", drop_boilerplate),
    ("near-duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix.

    Each stage's result is written as Parquet and read again, so a later stage
    never repeats an earlier one.
    """
    root = scratch_root(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{root}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
