"""Near-duplicate documents by minhash with tensored banding.

A text's set holds its distinct word shingles. Twelve small collections of
three minhashes each are computed for a set; every pair of collections forms
the key of one table, so 36 minhashes serve 66 tables of six hashes. Two
sets that share 85 % of their union meet in at least one table with
probability 0.9998.

Candidates are confirmed on full sets, without listing the pairs of a bucket:

1. Documents with equal sets become one class, named by its smallest id.
2. In each bucket every class is compared with the bucket's smallest id only.
   Copies of one text all link to it, so their number costs one comparison each.
3. Buckets of three or more that still hold different components are compared
   in blocks of bounded size; blocks return only the links that join components.

Step 3 is the exact way for what step 2 leaves open. Its work grows with the
square of the number of texts in such a bucket that are alike, but not alike
enough to link.

Compared sets hold every shingle as 32 bits. Two sets of 500 shingles seem to
share one too many once in 17,000 comparisons, which matters only to a pair
that is a single shingle short of linking.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.components import connected_components
from dimflow.llm.wordhash import mix, odd_numbers, shingle_set, word_hashes
from dimflow.sources.files import checkpoint_dir, scratch_root

COLLECTIONS = 12
HASHES = 3  # minhashes in a collection
BLOCK_SHINGLES = 1_000_000  # of one half of a block
BLOCK_SETS = 800
TILE = 4096  # shingles compared at a time inside a block
BROADCAST_IDS = 1_000_000  # of candidates, 8 bytes each

_MULTIPLIERS = odd_numbers(COLLECTIONS * HASHES, 11)[:, None]
_OFFSETS = odd_numbers(COLLECTIONS * HASHES, 12)[:, None]
_JOIN = odd_numbers(HASHES, 13)


def _minhashes(shingles: np.ndarray) -> np.ndarray:
    """One value for each collection of minhashes of a set that isn't empty."""
    least = np.full(COLLECTIONS * HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 1 << 14):
        part = shingles[None, start:start + (1 << 14)]
        least = np.minimum(least, ((part ^ _OFFSETS) * _MULTIPLIERS).min(axis=1))
    return mix((least.reshape(COLLECTIONS, HASHES) * _JOIN).sum(axis=1, dtype=np.uint64))


def _signatures(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                s = shingle_set(word_hashes(text), width)
                if len(s):
                    digest = [int(s.sum(dtype=np.uint64).view(np.int64)),
                              int(np.bitwise_xor.reduce(mix(s)).view(np.int64))]
                    rows.append((doc, len(s), *digest, _minhashes(s).view(np.int64)))
                else:
                    rows.append((doc, 0, 0, 0, None))
            yield pd.DataFrame(rows, columns=["id", "n", "d1", "d2", "bands"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(shingle_set(word_hashes(t), width) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n": [len(s) for s in sets], "shingles": sets})
    return run


def _root(parent: np.ndarray, x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _joining_links(percent: int):
    """Links of one block that join different components, as a spanning forest."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("id")
        sizes = block["n"].to_numpy()
        _, component = np.unique(block["component"], return_inverse=True)
        values, code = np.unique(np.concatenate(block["shingles"].to_list()), return_inverse=True)
        row = np.repeat(np.arange(len(block)), sizes)
        shared = np.bincount(code, minlength=len(values)) > 1
        rank = np.cumsum(shared) - 1
        row, code = row[shared[code]], rank[code[shared[code]]]
        order = np.argsort(code, kind="stable")
        row, code = row[order], code[order]
        common = np.zeros((len(block), len(block)), dtype=np.float32)
        for start in range(0, int(shared.sum()), TILE):
            lo, hi = np.searchsorted(code, [start, start + TILE])
            held = np.zeros((len(block), min(TILE, int(shared.sum()) - start)), dtype=np.float32)
            held[row[lo:hi], code[lo:hi] - start] = 1
            common += held @ held.T
        union = sizes[:, None] + sizes[None, :] - common
        linked = (100 * common >= percent * union) & (component[:, None] != component[None, :])
        found, parent, ids = [], np.arange(component.max() + 1), block["id"].to_numpy()
        for x, y in zip(*np.nonzero(np.triu(linked))):
            a, b = _root(parent, component[x]), _root(parent, component[y])
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((ids[x], ids[y]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents link when the shingles of ``width`` words they share make up at
    least ``percent`` percent of those of either. ``component_id`` is the
    smallest id that links reach, and ``kept`` marks that document. Ids are
    whole numbers.

    NULL, empty and blank texts have no shingles and link with nothing. Rows
    that repeat an id all get the smallest component of that id. A row with a
    NULL id is its own component, without a name, and kept. An empty table
    gives an empty result; other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = texts.mapInPandas(
        _signatures(width), "id long, n long, d1 long, d2 long, bands array<long>").checkpoint()
    classes = (signed.where("n > 0 AND id IS NOT NULL").groupBy("n", "d1", "d2")
               .agg(F.min("id").alias("rep"), F.min_by("bands", "id").alias("bands")).checkpoint())

    keys = [F.xxhash64(F.col("bands")[i], F.col("bands")[j], F.lit(i * COLLECTIONS + j))
            for i, j in combinations(range(COLLECTIONS), 2)]
    rows = classes.select("rep", "n", F.explode(F.array(*keys)).alias("key"))
    buckets = (rows.groupBy("key").agg(F.min(F.struct("rep", "n")).alias("pivot"), F.count("*").alias("members"))
               .where("members > 1"))
    path = f"{scratch_root(docs.sparkSession)}/buckets"
    rows.join(buckets, "key").write.parquet(path)  # many small rows, which Parquet packs better than a checkpoint
    members = docs.sparkSession.read.parquet(path)
    similar_size = 100 * F.least("n", "pivot.n") >= percent * F.greatest("n", "pivot.n")
    pairs = (members.where((F.col("rep") != F.col("pivot.rep")) & similar_size)
             .select("rep", F.col("pivot.rep").alias("pivot")).distinct().checkpoint())
    wanted = (members.where("members > 2").select(F.col("rep").alias("id"))
              .unionByName(pairs.select(F.explode(F.array("rep", "pivot")).alias("id"))).distinct().checkpoint())
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = (texts.join(wanted, "id").mapInPandas(_sets(width), "id long, n long, shingles array<int>")
            .checkpoint())

    left = sets.select(F.col("id").alias("rep"), F.col("n").alias("n1"), F.col("shingles").alias("s1"))
    right = sets.select(F.col("id").alias("pivot"), F.col("n").alias("n2"), F.col("shingles").alias("s2"))
    common = F.size(F.array_intersect("s1", "s2"))
    links = (pairs.join(left, "rep").join(right, "pivot")
             .where(100 * common >= percent * (F.col("n1") + F.col("n2") - common))
             .select(F.col("rep").alias("a"), F.col("pivot").alias("b")))
    first = connected_components(links)

    named = (members.where("members > 2").join(first, F.col("rep") == F.col("node"), "left")
             .select("key", "rep", "n", F.coalesce("component", "rep").alias("component")))
    # Buckets of the same documents in several tables are compared once.
    mixed = (named.groupBy("key")
             .agg(F.count("*").alias("members"), F.sum("n").alias("weight"),
                  F.min("component").alias("low"), F.max("component").alias("high"),
                  F.bit_xor(F.xxhash64("rep")).alias("who"))
             .where("low <> high").groupBy("members", "weight", "who").agg(F.min("key").alias("key")))
    parts = F.greatest(F.ceil(F.col("weight") / BLOCK_SHINGLES), F.ceil(F.col("members") / BLOCK_SETS))
    spread = (named.join(mixed.select("key", parts.alias("parts")), "key")
              .withColumn("part", F.pmod(F.xxhash64("rep"), "parts"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"),
                      F.col("rep").alias("id"), "component"))
    more = (spread.join(sets, "id").groupBy("key", "p", "q")
            .applyInPandas(_joining_links(percent), "a long, b long"))
    label = {s: first.select(F.col("node").alias(s), F.col("component").alias(f"c{s}")) for s in "ab"}
    second = connected_components(
        more.join(label["a"], "a", "left").join(label["b"], "b", "left")
        .select(F.coalesce("ca", "a").alias("a"), F.coalesce("cb", "b").alias("b")))

    named_classes = (classes.join(first, F.col("rep") == F.col("node"), "left")
                     .select("n", "d1", "d2", F.coalesce("component", "rep").alias("node"))
                     .join(second, "node", "left")
                     .select("n", "d1", "d2", F.coalesce("component", "node").alias("component")))
    labels = (signed.where("id IS NOT NULL").join(named_classes, ["n", "d1", "d2"], "left")
              .select("id", F.col("n"), F.coalesce("component", "id").alias("component")))
    repeated = (labels.groupBy("id").agg(F.count("*").alias("rows"), F.min("component").alias("least"))
                .where("rows > 1"))
    known = (labels.join(repeated, "id", "left")
             .select("id", "n", F.coalesce("least", "component").alias("component_id")))
    return (known.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))
            .unionByName(signed.where("id IS NULL")
                         .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                                 F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"))))
