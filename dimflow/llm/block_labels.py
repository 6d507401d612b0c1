"""Label the blocks of a page with a bidirectional LSTM, in numpy.

A block is read as two hashed vectors, one of its tag path and one of its
words, and a few measures of its length and links. One LSTM reads the blocks
of a page downwards and one upwards, so that each label depends on the whole
page. Pages are read side by side, longest first, without padding.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np

from dimflow.llm.page_blocks import Block, page_blocks
from dimflow.llm.page_layouts import MAIN, invented_page

PATH, WORDS, MEASURES = 192, 64, 6  # widths of the vectors
UNITS = 24
PAGES = 3000  # invented pages to learn from
PASSES = 4
SIDE_BY_SIDE = 64  # pages of one learning step
RATE = 0.01


@lru_cache(maxsize=100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    places = np.array([crc32(name.encode()) % PATH for name in path], dtype=np.int64)
    return np.minimum(np.bincount(places, minlength=PATH), 1).astype(np.float32)


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row for each block of a page."""
    rows = np.zeros((len(blocks), PATH + WORDS + MEASURES), dtype=np.float32)
    for i, block in enumerate(blocks):
        words = block.text.lower().encode("utf-8", "replace").split()
        codes = np.fromiter(map(crc32, words), dtype=np.int64, count=len(words))
        size = len(block.text)
        rows[i, :PATH] = _path_vector(block.path)
        rows[i, PATH:PATH + WORDS] = np.sqrt(np.bincount(codes % WORDS, minlength=WORDS) / len(words))
        rows[i, PATH + WORDS:] = (1, np.log1p(len(words)) / 5, min(1, block.linked / size), size < 30,
                                  block.text[-1] in ".!?\"”", i == 0)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class _Steps:
    """Pages side by side: the rows to read at every step, those of the longest pages first."""

    lengths: np.ndarray
    down: bool

    def __iter__(self):
        order = np.argsort(-self.lengths, kind="stable")
        sizes, ends = self.lengths[order], np.cumsum(self.lengths)[order]
        active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        for step, count in enumerate(active):
            yield (ends[:count] - sizes[:count] + step) if self.down else (ends[:count] - 1 - step)


def _read(inputs: np.ndarray, steps: list[np.ndarray], recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Outputs of one LSTM for every row; ``keep`` takes what learning needs of each step."""
    out = np.zeros((len(inputs), UNITS), dtype=np.float32)
    if not steps:
        return out
    h = c = np.zeros((len(steps[0]), UNITS), dtype=np.float32)
    for rows in steps:
        before, cell = h[:len(rows)], c[:len(rows)]
        z = inputs[rows] + before @ recurrent
        gates, new = _sigmoid(z[:, :3 * UNITS]), np.tanh(z[:, 3 * UNITS:])
        c = gates[:, UNITS:2 * UNITS] * cell + gates[:, :UNITS] * new
        shown = np.tanh(c)
        h = gates[:, 2 * UNITS:] * shown
        out[rows] = h
        if keep is not None:
            keep.append((rows, before, cell, gates, new, shown))
    return out


def _unread(gradient: np.ndarray, keep: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of an LSTM's inputs and recurrent weights, from the last step back."""
    inputs, weights = np.zeros((len(gradient), 4 * UNITS), dtype=np.float32), np.zeros_like(recurrent)
    dh = dc = np.zeros((0, UNITS), dtype=np.float32)
    for rows, before, cell, gates, new, shown in reversed(keep):
        more = np.zeros((len(rows) - len(dh), UNITS), dtype=np.float32)
        dh, dc = np.concatenate([dh, more]) + gradient[rows], np.concatenate([dc, more])
        take, hold, show = gates[:, :UNITS], gates[:, UNITS:2 * UNITS], gates[:, 2 * UNITS:]
        dc = dc + dh * show * (1 - shown ** 2)
        dz = np.concatenate([dc * new * take * (1 - take), dc * cell * hold * (1 - hold), dh * shown * show * (1 - show),
                             dc * take * (1 - new ** 2)], axis=1)
        inputs[rows] = dz
        weights += before.T @ dz
        dh, dc = dz @ recurrent.T, dc * hold
    return inputs, weights


class BlockLabeller:
    """Weights of both LSTMs and of the label, which is positive for main text."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        width = PATH + WORDS + MEASURES

        def weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {"down": weights(width, 4 * UNITS), "down again": weights(UNITS, 4 * UNITS),
                        "up": weights(width, 4 * UNITS), "up again": weights(UNITS, 4 * UNITS),
                        "label": weights(2 * UNITS + 1)}

    def _forward(self, vectors: np.ndarray, lengths: np.ndarray, keep: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        read = [np.ones((len(vectors), 1), dtype=np.float32)]
        for way in ("down", "up"):
            kept = None if keep is None else keep.setdefault(way, [])
            read.append(_read(vectors @ self.weights[way], list(_Steps(lengths, way == "down")),
                              self.weights[f"{way} again"], kept))
        outputs = np.concatenate(read, axis=1)
        return outputs, outputs @ self.weights["label"]

    def main_text(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether each row is main text; ``lengths`` says how many rows each page has."""
        return self._forward(vectors, lengths)[1] > 0

    def gradients(self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        keep: dict = {}
        outputs, score = self._forward(vectors, lengths, keep)
        error = ((_sigmoid(score) - labels) / len(labels)).astype(np.float32)
        found = {"label": outputs.T @ error}
        back = error[:, None] * self.weights["label"][None, 1:]
        for way, part in (("down", back[:, :UNITS]), ("up", back[:, UNITS:])):
            inputs, found[f"{way} again"] = _unread(part, keep[way], self.weights[f"{way} again"])
            found[way] = vectors.T @ inputs
        return found


def labelled_page(rng: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and labels of the blocks of an invented page."""
    blocks = page_blocks(invented_page(rng))
    labels = np.array([MAIN in b.text for b in blocks], dtype=np.float32)
    plain = [Block(b.text.replace(MAIN, "") or "-", b.path, b.linked) for b in blocks]
    return block_vectors(plain), labels


@lru_cache(maxsize=1)
def learn_labels(pages: int = PAGES, passes: int = PASSES) -> BlockLabeller:
    """A labeller fitted to invented pages by Adam; the same on every run."""
    rng = random.Random(7)
    examples = [(v, y) for v, y in (labelled_page(rng) for _ in range(pages)) if len(y)]
    model, step = BlockLabeller(), 0
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square = {k: np.zeros_like(w) for k, w in model.weights.items()}
    total = passes * -(-len(examples) // SIDE_BY_SIDE)
    for _ in range(passes):
        rng.shuffle(examples)
        for start in range(0, len(examples), SIDE_BY_SIDE):
            part = examples[start:start + SIDE_BY_SIDE]
            found = model.gradients(np.concatenate([v for v, _ in part]), np.array([len(y) for _, y in part]),
                                    np.concatenate([y for _, y in part]))
            step += 1
            rate = RATE * (1 - step / (total + 1))
            for k, g in found.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                model.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model
