"""A cheap grouping of near copies, for counting them once.

A text's word shingles are hashed once. Their values fall into equal ranges,
and the smallest of each range (of the next one, if it is empty) makes up a
sketch. Texts that agree in four values in a row become candidates, and are
joined if at least ``AGREE`` of all values agree. That needs the sketches alone,
never the texts again, but it errs near the threshold; ``near_duplicates``
decides exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.wordhash import mix, odd_numbers, shingle_hashes, word_hash_blocks
from dimflow.operators.components import connected_components, join_counted

WIDTH = 5  # words of a shingle
BANDS, IN_BAND = 12, 4
AGREE = 0.65  # of the values; copies that share 80 % of their shingles agree in more

_STARTS = np.arange(BANDS * IN_BAND, dtype=np.uint64) * np.uint64(2 ** 64 // (BANDS * IN_BAND))
_JOIN = odd_numbers(IN_BAND, 21)


def sketches(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bands, values) of each text, both empty for one without words."""
    for words, bounds in word_hash_blocks(texts):
        shingles = shingle_hashes(words, WIDTH)
        least = np.zeros((len(bounds) - 1, BANDS * IN_BAND), dtype=np.uint64)
        for row, start, end in zip(least, bounds, bounds[1:]):
            if end > start:
                own = shingles[start:end - WIDTH + 1] if end - start >= WIDTH else shingle_hashes(words[start:end], WIDTH)
                own = np.sort(own)
                row[:] = own.take(np.searchsorted(own, _STARTS), mode="wrap")
        bands = mix((least.reshape(-1, BANDS, IN_BAND) * _JOIN).sum(axis=2, dtype=np.uint64)).view(np.int64)
        values = (mix(least) & np.uint64(0xFFFF)).astype(np.uint16).view(np.int16)
        for k, some in enumerate(np.diff(bounds) > 0):
            yield (bands[k], values[k]) if some else (bands[k, :0], values[k, :0])


def sketch(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(bands, values) of one text."""
    return next(sketches([text]))


def copy_groups(sketched: DataFrame) -> DataFrame:
    """(copy, group) for texts with near copies; all others are groups of their own.

    ``sketched`` is a stored table of (copy, bands, values), where ``copy`` is a digest of the text.
    """
    rows = sketched.select("copy", F.explode("bands").alias("band"))
    buckets = (rows.groupBy("band").agg(F.min("copy").alias("first"), F.max("copy").alias("last"), F.count("*").alias("n"))
               .where(F.col("first") < F.col("last")).drop("last"))
    pairs = join_counted(rows, buckets, "band", "n").where(F.col("copy") != F.col("first")).select("copy", "first").distinct()
    own = sketched.select("copy", "values")
    agree = F.size(F.filter(F.zip_with("values", "others", lambda a, b: a == b), lambda same: same))
    links = (pairs.join(own, "copy").join(own.select(F.col("copy").alias("first"), F.col("values").alias("others")), "first")
             .where(agree >= AGREE * BANDS * IN_BAND))
    return connected_components(links, "copy", "first").select(F.col("node").alias("copy"), F.col("component").alias("group"))
