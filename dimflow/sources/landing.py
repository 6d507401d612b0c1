"""The landing area: landed files and the lines they carry.

Landed customer data comes as two tables: one row per landed file (its
name, business date, arrival time and header line) and one row per data
line, tagged with the file it came from. ``land_csv_folder``
lands a folder of CSV extracts.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.time import ts_literal
from dimflow.spec import CUSTOMER_HEADER, FEED_COLUMNS

FILE_COLUMNS = ("file_name", "business_date", "landed_at", "header")


def lines_with_files(feed: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Each landed line with its file's name, business date, arrival and header.

    ``files`` has one row per landed file; Spark broadcasts it when the
    runtime statistics show it is small and joins by shuffle otherwise.
    With ``how="left"``, lines of unknown files are kept with NULL file data.
    """
    return feed.join(files.select("file_id", *FILE_COLUMNS), "file_id", how)


def lines_near(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Lines whose file id lies between the least and the greatest of ``files``.

    The range reaches the scan of the feed, which then skips what was landed
    before and after. Join the result to ``files``: the range may hold others.
    """
    low, high = files.agg(F.min("file_id"), F.max("file_id")).first()
    return feed.where(F.col("file_id").between(F.lit(low), F.lit(high)))


def restrict_dates(files: DataFrame, dates: Sequence[date] | None) -> DataFrame:
    """Landed files of the given business dates (all when ``dates`` is None)."""
    if dates is None:
        return files
    return files.where(F.col("business_date").isin(list(dates)))


def header_ok(header: str = CUSTOMER_HEADER):
    return F.coalesce(F.col("header") == F.lit(header), F.lit(False))


def land_customer_lines(feed: DataFrame, files: DataFrame, run_ts: datetime,
                        header: str = CUSTOMER_HEADER) -> tuple[DataFrame, DataFrame]:
    """Bronze customer rows and the files rejected for their header.

    Lines of files whose header equals ``header`` exactly are landed as
    text, untouched, with one load time ``run_ts``; files with any other
    header are returned as the second table and land nothing.
    """
    accepted = files.where(header_ok(header)).select("file_id")
    landed = (feed.join(accepted, "file_id", "left_semi")
              .select("file_id", *FEED_COLUMNS, ts_literal(run_ts).alias("load_date")))
    return landed, refused_files(files, header)


def refused_files(files: DataFrame, header: str = CUSTOMER_HEADER) -> DataFrame:
    """Landed files with any other header than ``header``, by name."""
    return files.where(~header_ok(header)).select(
        "file_id", "file_name", "business_date", "header", F.lit("bad_header").alias("reason"))


def land_lookup(lookup: DataFrame, run_ts: datetime) -> DataFrame:
    """Bronze lookup: rows as given, stamped with the load time."""
    return lookup.select(*lookup.columns, ts_literal(run_ts).alias("load_date"))


FEED_DDL = ", ".join(f"{c} STRING" for c in FEED_COLUMNS)


def land_csv_folder(spark: SparkSession, path: str, run_ts: datetime,
                    header: str = CUSTOMER_HEADER) -> tuple[DataFrame, DataFrame]:
    """Bronze rows and refused files from a folder of CSV extracts.

    Each file's header is checked on its own: files whose first line is not
    exactly ``header`` land nothing and are returned by name with the header
    they carry. Lines of accepted files are parsed as text columns (empty
    fields are NULL, spaces are kept) and stamped with ``run_ts``. Blank lines
    land nothing.

    The whole folder is read once as lines. A file's header is the first line
    of the block that starts at byte 0 of the file: the line with the
    smallest position among those lines, found by one small aggregate (one
    row per file).
    """
    lines = (spark.read.text(path)
             .select("value",
                     F.col("_metadata.file_path").alias("file_name"),
                     (F.col("_metadata.file_block_start") == 0).alias("__first_block"),
                     F.monotonically_increasing_id().alias("__pos")))
    heads = (lines.where("__first_block")
             .groupBy("file_name")
             .agg(F.min_by("value", "__pos").alias("header"), F.min("__pos").alias("__head_pos")))
    tagged = lines.join(heads, "file_name", "inner")
    body = tagged.where(~(F.col("__first_block") & (F.col("__pos") == F.col("__head_pos"))))
    accepted = body.where((F.col("header") == F.lit(header)) & F.col("value").rlike(r"[^\x00-\x20]"))
    options = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = accepted.select("file_name", F.from_csv("value", FEED_DDL, options).alias("r"))
    landed = parsed.select("file_name", *[F.col(f"r.{c}").alias(c) for c in FEED_COLUMNS],
                           ts_literal(run_ts).alias("load_date"))
    refused = heads.where(F.col("header") != F.lit(header)).select(
        "file_name", "header", F.lit("bad_header").alias("reason"))
    return landed, refused


def land_renamed_files(spark: SparkSession, path: str, run_ts: datetime, header: str = CUSTOMER_HEADER) -> DataFrame:
    """Rows of the CSV files under ``path`` whose header is not exactly ``header``, matched by column name.

    Each value comes from the first column of its name, wherever that stands; a
    column that a file lacks is NULL, and columns of other names are dropped.
    Values may hold separators, doubled quotes and line breaks inside quotes.
    They stay text and unchanged, but for empty text, which becomes NULL.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("position"))
    heads = lines.where("start = 0").groupBy("file_name").agg(F.min_by("value", "position").alias("header"))
    # One path for each refused file reaches the driver, as for any list of files to read.
    refused = (heads.where(F.col("header") != header).groupBy("header").agg(F.collect_list("file_name").alias("files"))
               .collect())
    names = header.split(",")
    landed = spark.createDataFrame([], "file_name string, " + ", ".join(f"{n} string" for n in names))
    for row in refused:
        given = next(csv.reader([row["header"]]))
        rows = (spark.read.schema(", ".join(f"c{i} string" for i in range(len(given))))
                .options(header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE")
                .csv(row["files"]).withColumn("file_name", F.col("_metadata.file_path")))
        value = {n: F.nullif(F.col(f"c{given.index(n)}"), F.lit("")) if n in given else F.lit(None).cast("string") for n in names}
        landed = landed.unionByName(rows.select("file_name", *[value[n].alias(n) for n in names]))
    return landed.withColumn("load_date", ts_literal(run_ts))
