"""Document quality scores from statistics of the whole text.

A gradient-boosted tree model learns a quality mark from a bounded sample of
marked documents and then scores every document. Only the text is an input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.boosting import Trees, fit_trees
from dimflow.llm.wordhash import word_hashes

SAMPLE = 20_000  # marked documents a model learns from, at most
ACCEPT = 0.7

_CLASSES = np.full(256, 6)  # of bytes: 0 upper, 1 lower, 2 digit, 3 white space, 4 sentence marks, 5 symbols, 6 rest
_CLASSES[65:91], _CLASSES[97:123], _CLASSES[48:58] = 0, 1, 2
_CLASSES[[9, 10, 11, 12, 13, 32]] = 3
_CLASSES[[ord(c) for c in ".,;:?!'\"()-"]] = 4
_CLASSES[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 5


def text_statistics(text: str | None) -> np.ndarray:
    """Numbers that describe a text's make-up; all 0 for a NULL or empty one."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    if not len(raw):
        return np.zeros(20)
    seen = np.bincount(raw, minlength=256)
    share = np.bincount(_CLASSES, seen, 7) / len(raw)
    odds = seen[seen > 0] / len(raw)
    words = word_hashes(text)
    count = max(1, len(words))
    repeats = np.unique(words, return_counts=True)[1] if len(words) else np.zeros(1)
    pairs = np.unique(words[1:] * np.uint64(3) + words[:-1]) if len(words) > 1 else words
    lines = text.split("\n")
    return np.array([
        np.log1p(len(raw)), np.log1p(len(words)), len(raw) / count, *share,
        -(odds * np.log2(odds)).sum(), len(repeats) / count, repeats.max() / count,
        (len(pairs) + 1) / count, np.log1p(len(lines)), len(set(lines)) / len(lines),
        share[4] * len(raw) / count, share[5] * len(raw) / count, seen[ord("!")] / count,
        seen[ord("|")] / count])


def learn_quality(docs: DataFrame, marks: DataFrame, mark: str = "quality",
                  id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE) -> Trees:
    """Fit a model to ``marks`` (id, mark 0 or 1), from at most ``sample`` of them.

    The sample is the marks with the smallest hashed ids, so reruns agree.
    Marks without an id, a mark or a document are left out.
    """
    chosen = (marks.where(F.col(mark).isin(0, 1) & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("__id"), F.col(mark).cast("double").alias("mark"))
              .orderBy(F.xxhash64("__id"), "__id", "mark").limit(sample))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "mark": batch["mark"],
                                "x": [text_statistics(t) for t in batch["text"]]})

    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(chosen), F.col("id") == F.col("__id"))  # at most ``sample`` short rows
            .select(F.col("id").cast("string").alias("id"), "mark", "text")
            .mapInPandas(run, "id string, mark double, x array<double>").toPandas().sort_values(["id", "mark"]))
    features = np.stack(rows["x"].to_list()) if len(rows) else np.zeros((0, 20))
    return fit_trees(features, rows["mark"].to_numpy(dtype=float))


def quality_score(model: Trees, text: Column) -> Column:
    """The chance, from 0 to 1, that a text is good; NULL and empty texts get one too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.probability(np.stack([text_statistics(t) for t in texts])))

    return score(text)
