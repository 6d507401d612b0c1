"""Drop lines that follow a template which recurs across documents.

Lines are parsed by a tree of fixed depth: first by their number of tokens,
then by their leading tokens; a token with a digit counts as a variable field.
Inside a leaf, a token that keeps its place in enough lines is fixed and any
other is a variable field too. A line's template is its fixed tokens with the
fields left open.

How often a template recurs is counted by the groups of near copies whose texts
hold it, so copies of one text, altered or not, don't make its own lines look
like boilerplate. Pages that differ in too few words to be told from altered
copies count once, too. The parse that hashes the lines also sketches the text
for that grouping; afterwards only hashes move until the lines are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from dimflow.llm.copy_groups import copy_groups, sketches
from dimflow.sources.files import stored

DOCUMENTS = 10  # different documents that make a template recurring
LEADING = 3  # leading tokens that lead to a leaf
LEAST_FIXED = 5  # fixed tokens of a template that has fields other than numbers
FIXED_SHARE = 0.7
BROADCAST = 1_000_000  # rows of a few numbers each

FIELD = "<*>"
_DIGIT = re.compile("[0-9]")
_WITH_DIGIT = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")


def line_tokens(line: str) -> list[str]:
    """The tokens of a line, each one with a digit as an open field."""
    return (_WITH_DIGIT.sub(FIELD, line) if _DIGIT.search(line) else line).split()


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every line of a text: its leaf and its own hash, both 0 without a fixed token; and the text's sketch."""
    for batch in batches:
        rows = []
        for row, copy, text, own in zip(batch["__row"], batch["copy"], batch["text"], sketches(batch["text"])):
            parsed = [line_tokens(line) for line in text.split("\n")]
            parsed = [t if t.count(FIELD) < len(t) else [] for t in parsed]
            leaf = np.array([_hash(f"{len(t)} {' '.join(t[:LEADING])}") if t else 0 for t in parsed], dtype=np.uint64)
            code = np.array([_hash(" ".join(t)) if t else 0 for t in parsed], dtype=np.uint64)
            rows.append((row, copy, leaf.view(np.int64), code.view(np.int64), *own))
        yield pd.DataFrame(rows, columns=["__row", "copy", "leaf", "code", "bands", "values"])


@F.pandas_udf(ArrayType(StringType()))
def _tokens(lines: pd.Series) -> pd.Series:
    return lines.map(line_tokens)


def drop_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         documents: int = DOCUMENTS) -> DataFrame:
    """``docs`` without lines whose template recurs, and ``dropped_lines``, their line numbers from 0.

    Other lines keep their order and wording. Blank lines, and lines of
    numbers alone, are never dropped.
    A NULL text stays NULL; a text whose lines all recur becomes empty. Rows
    that repeat an id and a text are treated alike. A ``dropped_lines`` column
    of ``docs`` is replaced. An empty table gives an empty result.
    """
    own = docs.drop("dropped_lines").withColumn("__row", F.xxhash64(id_column, text_column))
    texts = own.select("__row", F.xxhash64(text_column).alias("copy"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    parsed = stored(texts.mapInPandas(_parse, "__row long, copy long, leaf array<long>, code array<long>, "
                                              "bands array<long>, values array<short>"))
    groups = copy_groups(parsed)

    # Every distinct line with the groups that hold it and the first place where it stands.
    lines = (parsed.join(groups, "copy", "left")
             .select("__row", F.coalesce("group", "copy").alias("group"), F.posexplode(F.arrays_zip("leaf", "code")).alias("line", "x"))
             .select("x.leaf", "x.code", "group", F.struct("__row", "line").alias("at")).where("code <> 0"))
    held = stored(lines.groupBy("leaf", "code", "group").agg(F.min("at").alias("at")))
    counts = stored(held.groupBy("leaf", "code").agg(F.count("*").alias("n"), F.min("at").alias("at")))
    same = counts.where(F.col("n") >= documents).select("code")

    # Leaves whose remaining lines could still share a template with fields.
    rest = counts.where(F.col("n") < documents)
    leaves = rest.groupBy("leaf").agg(F.sum("n").alias("m")).where(F.col("m") >= documents).select("leaf")
    wanted = stored(rest.join(leaves, "leaf", "left_semi").groupBy("at.__row")
                    .agg(F.collect_list(F.struct("leaf", "code", "n", "at.line")).alias("lines")))
    words = stored(texts.join(_small(wanted), "__row")
                   .select(F.split("text", "\n").alias("all"), F.explode("lines").alias("l"))
                   .select("l.leaf", "l.code", "l.n", _tokens(F.get("all", F.col("l.line"))).alias("tokens"))
                   .where(F.size("tokens") >= LEAST_FIXED)
                   .select("leaf", "code", "n", F.posexplode("tokens").alias("place", "token")).distinct())
    fixed = (words.groupBy("leaf", "place", "token").agg(F.sum("n").alias("m"))
             .where(F.col("m") >= documents).select("leaf", "place", "token", F.lit(1).alias("fixed")))
    shape = F.array_sort(F.collect_list(F.when(F.col("fixed") == 1, F.struct("place", "token"))))
    templates = stored(words.join(fixed, ["leaf", "place", "token"], "left").groupBy("leaf", "code", "n")
                       .agg(F.count("*").alias("size"), F.count("fixed").alias("held"), F.xxhash64(shape).alias("template"))
                       .where((F.col("held") >= LEAST_FIXED) & (F.col("held") >= FIXED_SHARE * F.col("size"))))
    # Altered copies of a line in altered copies of a text count once, too.
    common = (held.join(templates.select("leaf", "code", "template"), ["leaf", "code"])
              .select("leaf", "template", "group").distinct().groupBy("leaf", "template").agg(F.count("*").alias("m"))
              .where(F.col("m") >= documents).select("leaf", "template"))
    recurring = stored(same.unionByName(templates.join(common, ["leaf", "template"], "left_semi").select("code")).distinct())

    dropped = (parsed.select("__row", F.posexplode("code").alias("line", "code")).join(_small(recurring), "code", "left_semi")
               .groupBy("__row").agg(F.array_sort(F.collect_set("line")).alias("dropped_lines")))
    kept = F.filter(F.split(text_column, "\n"), lambda _, i: ~F.array_contains("dropped_lines", i))
    return (own.join(dropped, "__row", "left").drop("__row")
            .withColumn(text_column, F.when(F.col("dropped_lines").isNull(), F.col(text_column))
                        .otherwise(F.array_join(kept, "\n")))
            .withColumn("dropped_lines", F.coalesce("dropped_lines", F.array().cast("array<int>"))))


def _small(table: DataFrame) -> DataFrame:
    """``table``, to be broadcast if its counted rows are few enough."""
    return F.broadcast(table) if table.count() <= BROADCAST else table
