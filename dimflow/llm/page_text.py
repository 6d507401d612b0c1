"""Extract the main text of web pages by labelling every block of a page."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.block_labels import BlockLabeller, block_vectors, learn_labels
from dimflow.llm.page_blocks import page_blocks

TOGETHER = 5000  # blocks of pages that are read side by side


def _texts(model: BlockLabeller):
    def label(pages: list[list]) -> Iterator[str]:
        lengths = np.array([len(blocks) for blocks in pages])
        if lengths.sum():
            main = model.main_text(np.concatenate([block_vectors(b) for b in pages if b]), lengths[lengths > 0])
        at = 0
        for blocks in pages:
            yield "\n".join(b.text for b, kept in zip(blocks, main[at:at + len(blocks)]) if kept) if blocks else ""
            at += len(blocks)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, pages, count = [], [], 0
            for html in batch:
                pages.append(page_blocks(html))
                count += len(pages[-1])
                if count >= TOGETHER:
                    texts.extend(label(pages))
                    pages, count = [], 0
            texts.extend(label(pages))
            yield pd.Series(texts, dtype=object)
    return run


def main_text(pages: DataFrame, html_column: str = "html", model: BlockLabeller | None = None,
              into: str = "text") -> DataFrame:
    """``pages`` with the main text of each in column ``into``, its blocks joined by line breaks.

    Character references are decoded and white space inside a block is one
    space; nothing else is changed, shortened or dropped from a kept block.
    NULL and empty pages, and pages without main text, give an empty text.
    Repeated rows are treated alike, very long pages are read whole, an empty
    table gives an empty result, and a column of the name ``into`` is replaced.
    ``model`` is by default one that learned from invented pages.
    """
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return run(batches)

    run = _texts(model or learn_labels())
    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return pages.withColumn(into, F.pandas_udf(extract, "string")(F.col(html_column)))
