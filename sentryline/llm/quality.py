"""Text quality by a generalised additive model with pairwise interactions.

Measures of the whole text are cut into bins.  Boosting visits the measures in
turn and fits a shallow tree to what is still unexplained; as a tree on one
measure is a function of its bin, all trees of a measure add up to one lookup
table.  The pairs of measures that explain most of the rest then get tables of
their own.  A score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations, islice
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentryline.llm.texts import map_texts, sample_rows

BINS = 32
MEASURES = ["length", "words", "word_length", "small_letters", "capitals", "digits", "marks", "exclamations",
            "other_signs", "line_ends", "plain_words", "distinct_words", "word_repeats", "distinct_lines"]


def character_kinds() -> np.ndarray:
    """Small letter 0, capital 1, digit 2, sentence mark 3, exclamation mark 4, other sign 5, line feed 6, space 7."""
    kinds = np.full(0x110000, 5, np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            kinds[code] = c.isupper()
        elif c.isdigit():
            kinds[code] = 2
        elif c.isspace():
            kinds[code] = 7
    for c, kind in {**dict.fromkeys(".,;:?'\"()-", 3), "!": 4, "\n": 6}.items():
        kinds[ord(c)] = kind
    return kinds


KINDS = character_kinds()


def measure(text: str) -> list[float]:
    """The values of ``MEASURES``; an empty text has zeros."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = np.bincount(KINDS[codes], minlength=8) / max(len(codes), 1)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    return [np.log1p(len(codes)), np.log1p(len(words)), sum(map(len, words)) / n, *kinds[:7],
            sum(map(str.isalnum, words)) / n, len(set(words)) / n, sum(map(eq, words, islice(words, 1, None))) / n,
            len(set(lines)) / len(lines)]


def _step(slopes: np.ndarray, curves: np.ndarray) -> np.ndarray:
    """Newton steps of leaves."""
    return slopes / (curves + 1.0)


def line_tree(slopes: np.ndarray, curves: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over the bins of one measure: the value of its leaf for every bin."""
    left_s, left_c = np.cumsum(slopes)[:-1], np.cumsum(curves)[:-1]
    right_s, right_c = slopes.sum() - left_s, curves.sum() - left_c
    if depth == 0 or not len(left_s):
        return np.full(len(slopes), _step(slopes.sum(), curves.sum()))
    cut = int(np.argmax(left_s * _step(left_s, left_c) + right_s * _step(right_s, right_c))) + 1
    return np.concatenate([line_tree(slopes[:cut], curves[:cut], depth - 1),
                           line_tree(slopes[cut:], curves[cut:], depth - 1)])


def grid_tree(slopes: np.ndarray, curves: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over the bins of two measures that cuts each once: its values, and how much it explains."""
    corner_s, corner_c = (np.cumsum(np.cumsum(x, 0), 1) for x in (slopes, curves))
    parts = []
    for x in (corner_s, corner_c):
        both, first, second = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1]
        parts.append([both, first - both, second - both, x[-1, -1] - first - second + both])
    gain = sum(s * _step(s, c) for s, c in zip(*parts))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    low_low, low_high, high_low, high_high = (_step(s[i, j], c[i, j]) for s, c in zip(*parts))
    values = np.empty_like(slopes)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:] = low_low, low_high
    values[i + 1:, :j + 1], values[i + 1:, j + 1:] = high_low, high_high
    return values, float(gain[i, j])


@dataclass
class QualityModel:
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: np.ndarray = field(default_factory=lambda: np.zeros((0, BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of quality label 1 for rows of measures."""
        total = np.full(len(values), self.base)
        if self.edges:
            bins = self.bins(values)
            total += sum(table[b] for table, b in zip(self.tables, bins))
            total += sum(table[bins[i], bins[j]] for (i, j), table in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 8, rate: float = 0.1) -> QualityModel:
    """Boost tables for single measures in turn, then for the ``pairs`` pairs that explain most of the rest."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(base=float(np.log(share / (1 - share))))
    if not len(labels):
        return model
    model.edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
    model.tables = np.zeros((values.shape[1], BINS))
    bins, total = model.bins(values), np.full(len(labels), model.base)

    def unexplained(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size))

    for _ in range(rounds):
        for table, own in zip(model.tables, bins):
            change = rate * line_tree(*unexplained(own, BINS))
            table += change
            total += change[own]
    cells = {(i, j): bins[i] * BINS + bins[j] for i, j in combinations(range(len(bins)), 2)}

    def grid(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        return grid_tree(*(x.reshape(BINS, BINS) for x in unexplained(cells[pair], BINS * BINS)))

    best = sorted(cells, key=lambda pair: -grid(pair)[1])[:pairs]
    model.pairs = {pair: np.zeros((BINS, BINS)) for pair in best}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            change = rate * grid(pair)[0]
            table += change
            total += change.ravel()[cells[pair]]
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Train on about ``sample`` labelled documents.

    Labels are 0 or 1; rows with a NULL label and labels without a document are
    left out.  With no rows left, every text scores 0.5.
    """
    chosen = sample_rows(labels.where(F.col(label_column).isNotNull()), id_column, sample).select(id_column, label_column)
    rows = docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)
    found = map_texts(rows, [id_column, label_column], text_column, "measures array<double>", lambda lists: (
        {"measures": [measure(t) for t in texts]} for texts in lists)).orderBy(id_column).collect()
    return fit(np.array([r[2] for r in found], float).reshape(-1, len(MEASURES)), np.array([r[1] for r in found], float))


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the model's chance that its label is 1; NULL texts count as empty."""
    def score(lists: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        for texts in lists:
            yield {"score": model.score(np.array([measure(t) for t in texts])).tolist()}

    return map_texts(docs, id_column, text_column, "score double", score)
