"""Quality classifier: a generalised additive model with pairwise interactions over text measures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import text_udf

MEASURES = ("words", "word_length", "capitals", "digits", "marks", "symbols", "bars", "exclamations", "sentences",
            "distinct", "repeats", "duplicate_lines", "line_words", "common_word")
_BYTES = np.arange(256)
_GROUPS = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b"!\"'(),-./:;?")), np.isin(_BYTES, list(b"#*$%&<>=_~^+@")), _BYTES == 124, _BYTES == 33,
    np.isin(_BYTES, list(b".?")), (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)]).astype(np.float64)


def measure(data: bytes) -> list[float]:
    """The measures of one whole text that the model sees, in the order of ``MEASURES``."""
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    upper, digits, marks, symbols, bars, loud, ends, spaces = _GROUPS @ np.bincount(
        np.frombuffer(data, np.uint8), minlength=256)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [np.log1p(len(words)), (len(data) - spaces) / n, upper / size, digits / size, marks / n, symbols / n,
            bars / n, loud / n, ends / n, len(counts) / n, sum(map(eq, words, words[1:])) / n,
            1 - len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))),
            max(counts.values(), default=0) / n]


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 5.0) -> np.ndarray:
    """Values per bin of a shallow regression tree over one binned measure."""
    g, w = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left_g ** 2 / (left_w + ridge) + (g - left_g) ** 2 / (w - left_w + ridge)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g ** 2 / (w + ridge) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), g / (w + ridge))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values per cell of a tree that cuts the first measure once, then the second on each side."""
    steps = _tree(gradient.sum(axis=1), weight.sum(axis=1), 1)
    cut = int(np.argmax(steps != steps[0]))
    parts = [slice(0, cut), slice(cut, None)] if cut else [slice(None)]
    out = np.empty_like(gradient)
    for part in parts:
        out[part] = _tree(gradient[part].sum(axis=0), weight[part].sum(axis=0), 1)
    return out


@dataclass
class AdditiveModel:
    """Lookup tables: one per measure, and one per pair of measures over coarser bins."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    COARSE = 4  # fine bins in one bin of a pair table

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T)], axis=1)

    def raw(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, a] // self.COARSE, bins[:, b] // self.COARSE]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        return 1 / (1 + np.exp(-self.raw(self.bins(values))))


def fit(values: np.ndarray, labels: np.ndarray, n_bins: int = 32, rounds: int = 120, n_pairs: int = 6,
        rate: float = 0.15) -> AdditiveModel:
    """Boost shallow trees in cycles: over all single measures first, then over the pairs that help most.

    Each tree sees one measure (or one pair), and is added to that measure's table, so the finished
    model is a sum of table lookups.  Without rows of both labels the model gives a constant.
    """
    values = values.reshape(len(labels), len(MEASURES))
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(v) else np.zeros(0)
             for v in values.T]
    rate_of_ones = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, float(np.log(rate_of_ones / (1 - rate_of_ones))),
                          [np.zeros(len(e) + 1) for e in edges], [], [])
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    bins = model.bins(values)
    total = model.raw(bins)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            gradient, weight = slopes()
            step = rate * _tree(np.bincount(bins[:, k], gradient, len(table)),
                                np.bincount(bins[:, k], weight, len(table)), 2)
            table += step
            total += step[bins[:, k]]
    coarse, side = bins // model.COARSE, n_bins // model.COARSE + 1
    cells = {(a, b): coarse[:, a] * side + coarse[:, b] for a, b in combinations(range(len(edges)), 2)}

    def grid(cell, x):
        return np.bincount(cell, x, side * side).reshape(side, side)

    gradient, weight = slopes()
    gains = {pair: float((grid(cell, gradient) ** 2 / (grid(cell, weight) + 5)).sum()) for pair, cell in cells.items()}
    model.pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:n_pairs]
    model.pair_tables = [np.zeros((side, side)) for _ in model.pairs]
    for _ in range(rounds // 2):
        for pair, table in zip(model.pairs, model.pair_tables):
            gradient, weight = slopes()
            step = rate * _pair_tree(grid(cells[pair], gradient), grid(cells[pair], weight))
            table += step
            total += step.ravel()[cells[pair]]
    return model


def fit_documents(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text",
                  label: str = "quality", max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model on labelled documents whose key passes ``usable``.

    At most ``max_rows`` labelled rows, those with the smallest key hashes, are used.  Only their
    measures (14 numbers a row) reach the driver.  Null labels and null keys are left out.
    """
    chosen = (labels.filter(usable & F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(max_rows))
    fields = ", ".join(f"{name} double" for name in MEASURES)
    rows = (docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
            .join(F.broadcast(chosen), F.col("_id") == F.col("_key"))
            .select("_key", "_label", text_udf(lambda: measure, fields)(F.col("_text")).alias("m"))
            .select("_key", "_label", "m.*").toPandas().sort_values(["_key", "_label", *MEASURES]))
    return fit(rows[list(MEASURES)].to_numpy(np.float64), rows["_label"].to_numpy(np.float64))


def score_documents(docs: DataFrame, model: AdditiveModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add ``into``: the probability that a document has label 1.

    Null texts score like empty ones.  All rows and columns stay; a column already named ``into``
    is replaced.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            values = np.array([measure(data or b"") for data in batch], dtype=np.float64)
            yield pd.Series(model.score(values.reshape(len(batch), len(MEASURES))))

    udf = F.pandas_udf(run, "double").asNondeterministic()
    return docs.withColumn(into, udf(F.col(text).cast("binary")))
