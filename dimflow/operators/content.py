"""Find files with the same content, whatever their names and the order of their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.sources.files import stored


def same_content(files: DataFrame, lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(file_id, first_file_id): the earliest file whose rows agree in all ``columns``, each as often.

    Earlier means a smaller ``landed_at``, then a smaller ``file_id``. NULL
    differs from an empty text; files without rows equal each other. Digests
    that ignore order propose equal files. Each is then compared row by row with
    the first of its digest; should some differ after all, they are compared
    among themselves.
    """
    # Sums of digests tell apart how often a row occurs, and are pre-aggregated in each task.
    total = [F.sum(F.xxhash64(F.lit(seed), *[F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in columns])
                   .cast("decimal(38,0)")).alias(f"d{seed}") for seed in (1, 2)]
    per_file = lines.groupBy("file_id").agg(F.count("*").alias("rows"), *total)
    open_files = stored(files.select("file_id", "landed_at").join(per_file, "file_id", "left")
                        .fillna(0, ["rows"]).na.fill(0, ["d1", "d2"]))
    result = None
    while True:
        earliest = Window.partitionBy("rows", "d1", "d2").orderBy("landed_at", "file_id")
        paired = open_files.withColumn("first_file_id", F.first("file_id").over(earliest))
        copies = paired.where("file_id <> first_file_id AND rows > 0").select("file_id", "first_file_id")
        members = copies.unionByName(copies.select(F.col("first_file_id").alias("file_id"), "first_file_id")).distinct()
        counted = (lines.join(members.select("file_id").distinct(), "file_id", "left_semi")
                   .groupBy("file_id", *columns).agg(F.count("*").alias("n")))
        row = F.struct(*columns, "n")
        firsts = (counted.select(F.col("file_id").alias("first_file_id"), row.alias("row"))
                  .join(copies.select("first_file_id").distinct(), "first_file_id", "left_semi"))
        # Both files have as many rows, so one that holds all of the other's differs in none.
        differing = stored(counted.select("file_id", row.alias("row")).join(copies, "file_id")
                           .join(firsts, ["first_file_id", "row"], "left_anti").select("file_id").distinct())
        settled = paired.join(differing, "file_id", "left_anti").select("file_id", "first_file_id")
        result = settled if result is None else result.unionByName(settled)
        if differing.isEmpty():
            return result
        open_files = open_files.join(differing, "file_id", "left_semi")


def file_status(files: DataFrame, lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every file with its first equal one and 'copy', 'resent' (a known name, new content) or 'new'."""
    by_name = Window.partitionBy("file_name").orderBy("landed_at", "file_id")
    known = files.select("file_id", "file_name", (F.row_number().over(by_name) > 1).alias("named"))
    status = (F.when(F.col("first_file_id") != F.col("file_id"), "copy").when(F.col("named"), "resent").otherwise("new"))
    return (known.join(same_content(files, lines, columns), "file_id")
            .select("file_id", "file_name", "first_file_id", status.alias("status")))
