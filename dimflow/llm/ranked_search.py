"""Rank documents for search texts by weighted term frequency, exactly.

Documents are sparse vectors over the terms of the search texts. Each task
keeps its documents in ball trees: a node knows the centre of its vectors and
the radius around it, which bounds the score of everything below. A search
walks a tree best bound first and stops when no bound reaches the documents
found so far. Bounds are computed in doubles and rounded up; scores are whole
numbers, so the ranking is exact.

Search texts are taken in blocks of bounded size, and only their own terms are
counted in the documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.sources.files import stored

BLOCK_ITEMS = 1000  # search texts handled at once
BLOCK_CHARS = 4_000_000
TREE_DOCUMENTS = 16_384
TREE_ENTRIES = 4_000_000  # of documents and terms in one tree
LEAF = 256  # documents in a leaf
_SLACK = 1e-9  # far above the rounding errors of a sum of doubles

#: ASCII letters are lower-cased, digits kept, other ASCII characters separate terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, in order, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _count_terms(places: dict[bytes, int]):
    """For every document its length in terms, and how often it holds each known term."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                words = terms_of(text)
                found = Counter(map(places.get, words))
                found.pop(None, None)
                rows.append((doc, len(words), list(found), list(found.values())))
            yield pd.DataFrame(rows, columns=["id", "n", "terms", "tf"])
    return run


class BallTree:
    """Sparse vectors of documents, halved until a leaf holds at most ``LEAF`` of them.

    ``starts`` is where each document's entries begin; every document has one at least.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.ids, self.terms, self.values = ids, terms, values
        self.starts = np.append(starts, len(terms))
        self.width = width
        self.norms = np.add.reduceat(values.astype(float) ** 2, starts)
        self.centres, self.radii, self.children, self.leaves = [], [], [], []
        self._grow(np.arange(len(ids)))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the entries of ``rows``, and where each row's begin among them."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        begin = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[rows] - begin, sizes) + np.arange(sizes.sum()), begin

    def _vector(self, row: int) -> np.ndarray:
        own = slice(self.starts[row], self.starts[row + 1])
        return np.bincount(self.terms[own], self.values[own], self.width)

    def _grow(self, rows: np.ndarray) -> int:
        node = len(self.centres)
        at, begin = self._entries(rows)
        terms, values = self.terms[at], self.values[at]
        centre = np.bincount(terms, values, self.width) / len(rows)
        size = centre @ centre

        def products(vector: np.ndarray) -> np.ndarray:
            return np.add.reduceat(vector[terms] * values, begin)

        norms = self.norms[rows]
        distance = norms - 2 * products(centre) + size
        self.centres.append(centre)
        self.radii.append(math.sqrt(max(0.0, (distance + _SLACK * (norms + size)).max())))
        self.children.append(())
        self.leaves.append(None)
        if len(rows) <= LEAF:
            self.leaves[node] = (terms, values, begin, self.ids[rows])
            return node
        far = self._vector(rows[distance.argmax()])
        to_far = products(far)
        other = self._vector(rows[(norms - 2 * to_far).argmax()])
        order = np.argsort(to_far - products(other), kind="stable")
        half = len(rows) // 2
        self.children[node] = (self._grow(rows[order[:half]]), self._grow(rows[order[half:]]))
        return node

    def search(self, wanted: np.ndarray, top: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (ids and scores, in rank order) after this tree's documents have joined.

        ``wanted`` marks the terms whose values add up to a score.
        """
        places = np.flatnonzero(wanted)
        bounds = self.centres[:, places].sum(axis=1) + math.sqrt(len(places)) * self.radii
        bounds = bounds * (1 + _SLACK) + 1
        ids, scores = best
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if len(scores) == top and -bound < scores[-1]:
                break
            for child in self.children[node]:
                heapq.heappush(heap, (-bounds[child], child))
            if self.leaves[node] is not None:
                terms, values, begin, own = self.leaves[node]
                found = np.add.reduceat(values * wanted[terms], begin)
                good = found > 0 if len(scores) < top else found >= max(1, scores[-1])
                if good.any():
                    ids, scores = np.append(ids, own[good]), np.append(scores, found[good])
                    order = np.lexsort((ids, -scores))[:top]
                    ids, scores = ids[order], scores[order]
        return ids, scores


def _search(items: list[tuple[int, list[int]]], weights: np.ndarray, documents: int, length: int, top: int):
    """The best documents of a task for every item, found tree by tree."""
    def tree(rows: list) -> BallTree:
        sizes = np.array([len(t) for _, _, t, _ in rows])
        n = np.repeat(np.array([n for _, n, _, _ in rows], dtype=np.int64), sizes)
        terms = np.concatenate([t for _, _, t, _ in rows]).astype(np.int64)
        tf = np.concatenate([f for _, _, _, f in rows]).astype(np.int64)
        saturation = 100 - 50 + (50 * n * documents) // length
        values = weights[terms] * ((1_000_000_000 * tf) // (1000 * tf + 20 * saturation))
        ids = np.array([i for i, _, _, _ in rows], dtype=np.int64)
        return BallTree(ids, np.cumsum(sizes) - sizes, terms, values, len(weights))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.empty(0, dtype=np.int64)
        best = [(none, none)] * len(items)
        rows, entries = [], 0

        def finish() -> None:
            grown = tree(rows)
            for k, (_, places) in enumerate(items):
                wanted = np.zeros(len(weights), dtype=np.int64)
                wanted[places] = 1
                best[k] = grown.search(wanted, top, best[k])

        for batch in batches:
            for row in zip(batch["id"], batch["n"], batch["terms"], batch["tf"]):
                rows.append(row)
                entries += len(row[2])
                if len(rows) == TREE_DOCUMENTS or entries >= TREE_ENTRIES:
                    finish()
                    rows, entries = [], 0
        if rows:
            finish()
        for (item, _), (ids, scores) in zip(items, best):
            if len(ids):
                yield pd.DataFrame({"item": item, "id": ids, "score": scores})
    return run


def ranked_search(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text: str = "text", top: int = 50) -> DataFrame:
    """(item id, rank, document id, score): the ``top`` documents of ``docs`` for every text of ``items``.

    A term weighs ``floor(1000 * ln((2N + 2) / (2 df + 1)))``; a document's
    score adds, for each distinct term of the item, that weight times a whole
    number that grows with the term's frequency and levels off sooner in short
    documents. Equal scores are ranked by ascending id. Documents scoring 0 are
    left out.

    Ids are whole numbers. NULL, empty and very long texts are taken as they
    are: the first two hold no terms. Rows without an id are ignored. Every row
    of ``docs`` is a document, also where it repeats another; of equal rows of
    ``items`` one counts, and different texts of one item id are ranked apart.
    An empty table on either side gives an empty result. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    asked = items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text).alias("text")).where(
        "item IS NOT NULL AND text IS NOT NULL").distinct()
    size = asked.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.char_length("text")), F.lit(0)).alias("chars")).first()
    blocks = max(1, -(-size["n"] // BLOCK_ITEMS), -(-size["chars"] // BLOCK_CHARS))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        ranked = _rank_block(texts, [(row["item"], set(terms_of(row["text"]))) for row in part], top)
        found = ranked if found is None else found.unionByName(ranked)
    return found.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def _rank_block(texts: DataFrame, items: list[tuple[int, set[bytes]]], top: int) -> DataFrame:
    places = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    vectors = stored(texts.mapInPandas(_count_terms(places), "id long, n long, terms array<int>, tf array<int>"))
    total = vectors.agg(F.count(F.when(F.col("n") > 0, 1)).alias("documents"),
                        F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    # One count for each term of the block's items.
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * held.get(i, 0) + 1)))
                        for i in range(len(places))], dtype=np.int64)
    numbered = [(k, [places[t] for t in terms]) for k, (_, terms) in enumerate(items)]
    search = _search(numbered, weights, total["documents"], total["length"], top)
    best = vectors.where(F.size("terms") > 0).mapInPandas(search, "item int, id long, score long")
    by_rank = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ids = F.array(*[F.lit(item).cast("long") for item, _ in items]) if items else F.array().cast("array<long>")
    return (best.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= top)
            .select(F.get(ids, F.col("item")).alias("item"), "rank", "id", "score"))
