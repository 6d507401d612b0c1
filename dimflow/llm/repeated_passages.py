"""Remove passages that repeat an earlier document's, keeping their offsets.

A text is cut into lines, and lines into sentences. Units are normalised (case
and white space) and grouped by digest over all documents; the earliest by
document id and offset is the original. Repeats that follow each other form a
passage, which is removed when it is long enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.sources.files import checkpoint_dir

LEAST_WORDS = 30

_UNIT = re.compile(r"\S[^\n]*?(?:[.!?](?=\s)|$)", re.MULTILINE)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Two 64-bit halves of a digest for each unit of a text."""
    for batch in batches:
        found = []
        for text in batch["text"]:
            units = (" ".join(unit.lower().split()) for unit in _UNIT.findall(text))
            raw = b"".join(xxhash.xxh3_128_digest(unit.encode("utf-8", "replace")) for unit in units)
            found.append(np.frombuffer(raw, dtype=np.int64))
        yield pd.DataFrame({"row": batch["row"], "id": batch["id"].astype("Int64"), "halves": found})


def repeated_spans(text: str, repeated: set[int], least_words: int) -> list[tuple[int, int]]:
    """(start, end) of runs of repeated units, given by number, with at least ``least_words`` words."""
    spans, start, words = [], None, 0
    for number, unit in enumerate(_UNIT.finditer(text)):
        if number in repeated:
            start = unit.start() if start is None else start
            end, words = unit.end(), words + len(unit.group().split())
        elif start is not None:
            if words >= least_words:
                spans.append((start, end))
            start, words = None, 0
    return [*spans, (start, end)] if start is not None and words >= least_words else spans


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without repeated passages, and ``removed``, their (start, end) in the original text.

    Offsets count characters. The earliest occurrence stays, by id (NULL
    first), then offset. Rows that repeat an id and a text are one document.
    NULL and empty texts stay as they are. A ``removed`` column of ``docs`` is
    replaced. An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    row = F.xxhash64(F.col(id_column), F.col(text_column))
    digests = (docs.where(F.col(text_column).isNotNull())
               .select(row.alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .mapInPandas(_digests, "row long, id long, halves array<long>").checkpoint())
    units = (digests.where(F.size("halves") > 0)
             .select("row", "id", "halves", F.explode(F.sequence(F.lit(0), F.size("halves") - 1, F.lit(2))).alias("half"))
             .select("row", "id", F.shiftright("half", 1).alias("unit"), F.get("halves", F.col("half")).alias("a"),
                     F.get("halves", F.col("half") + 1).alias("b")))
    place = F.struct("id", "row", "unit")
    firsts = (units.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("a", "b", "first"))
    repeats = (units.join(firsts, ["a", "b"]).where(~place.eqNullSafe(F.col("first")))
               .groupBy(F.col("row").alias("__row")).agg(F.collect_set("unit").alias("__units")))
    own = docs.drop("removed").withColumn("__row", row)
    joined = own.join(repeats, "__row", "left").drop("__row")

    @F.pandas_udf("struct<text:string,removed:array<struct<start:long,end:long>>>")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, numbers in zip(texts, repeated):
            spans = repeated_spans(text, set(numbers), least_words)
            for start, end in reversed(spans):
                text = text[:start] + text[end:].removeprefix("\n")
            kept.append(text)
            removed.append([{"start": start, "end": end} for start, end in spans])
        return pd.DataFrame({"text": kept, "removed": removed})

    none = F.struct(F.col(text_column).alias("text"), F.array().cast("array<struct<start:long,end:long>>").alias("removed"))
    # Texts without repeats don't go through Python.
    some = joined.where("__units IS NOT NULL").withColumn("__cut", cut(F.col(text_column), F.col("__units")))
    rest = joined.where("__units IS NULL").withColumn("__cut", none)
    return (some.unionByName(rest).withColumn(text_column, F.col("__cut.text"))
            .withColumn("removed", F.col("__cut.removed")).drop("__cut", "__units"))
