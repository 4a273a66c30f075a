"""Language identification with a small convolutional network over bytes, trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256       # bytes in a window
WIDTHS = (2, 3, 4)  # filter widths in bytes
FILTERS = 8        # filters of each width
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_REACH = max(WIDTHS) - 1


def windows(text: str) -> np.ndarray:
    """The whole lower-case text as rows of ``WINDOW`` bytes plus the reach of the widest filter.

    The last window is filled with zero bytes, which no filter scores.
    """
    data = np.frombuffer(text.lower().encode(), np.uint8)
    rows = max(1, -(-len(data) // WINDOW))
    padded = np.zeros(rows * WINDOW + _REACH, np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + _REACH)[::WINDOW]


def spread_windows(text: str, most: int = 6) -> np.ndarray:
    """Up to ``most`` windows spread evenly over the text."""
    rows = windows(text)
    return rows[np.unique(np.linspace(0, len(rows) - 1, most).astype(int))]


@dataclass
class ByteNetwork:
    """``filters[k]`` weighs byte values at offset k, for every filter that is wider than k."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def convolve(self, rows: np.ndarray) -> np.ndarray:
        """Filter responses at every position: (windows, positions, filters)."""
        rows = rows.astype(np.intp)
        out = np.take(self.filters[0], rows[:, :WINDOW], axis=0)
        for k, table in enumerate(self.filters[1:], 1):
            out[:, :, -table.shape[1]:] += np.take(table, rows[:, k:WINDOW + k], axis=0)
        return out

    def probabilities(self, rows: np.ndarray, block: int = 32) -> np.ndarray:
        """Softmax of every window; windows go through in blocks that fit the processor's cache."""
        pooled = np.concatenate([self.convolve(rows[i:i + block]).max(axis=1) for i in range(0, len(rows), block)])
        return softmax(np.maximum(pooled + self.bias, 0) @ self.dense + self.offset)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(picked: list[np.ndarray], labels: list[str], epochs: int = 8, batch: int = 64, rate: float = 0.01,
          seed: int = 7) -> ByteNetwork:
    """Fit filters and output layer by Adam on the windows picked from each text."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    wide = [FILTERS * sum(w > k for w in WIDTHS) for k in range(max(WIDTHS))]
    net = ByteNetwork(languages, [random.normal(0, 0.1, (256, n)).astype(np.float32) for n in wide],
                      np.zeros(total, np.float32),
                      random.normal(0, 0.3, (total, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    for table in net.filters:
        table[0] = 0
    if len(languages) < 2:
        return net
    data = np.concatenate(picked)
    number = {language: i for i, language in enumerate(languages)}
    target = np.repeat([number[x] for x in labels], [len(rows) for rows in picked])
    parts = [*net.filters, net.bias, net.dense, net.offset]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(data))
        for i in range(0, len(order), batch):
            rows, y = data[order[i:i + batch]], target[order[i:i + batch]]
            response = net.convolve(rows)
            where = response.argmax(axis=1)
            pooled = np.take_along_axis(response, where[:, None], axis=1)[:, 0] + net.bias
            hidden = np.maximum(pooled, 0)
            error = softmax(hidden @ net.dense + net.offset)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.dense.T) * (pooled > 0)
            slopes = []
            for k, table in enumerate(net.filters):
                columns = np.arange(total - table.shape[1], total)
                seen = np.take_along_axis(rows, where[:, columns] + k, axis=1).astype(np.int64)
                cell = seen * len(columns) + np.arange(len(columns))
                slope = np.bincount(cell.ravel(), back[:, columns].ravel(), table.size).reshape(table.shape)
                slope[0] = 0
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(parts, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def train_documents(docs: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = 400, most: int = 80_000) -> ByteNetwork:
    """Train on labelled documents that pass ``usable`` and hold a letter.  Every label is learned.

    The sample is bounded: about ``per_language`` documents of each label, those with the smallest key
    hashes, or fewer with so many labels that this would be over ``most`` documents, and six windows of each.
    """
    labelled = docs.filter(usable & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).cast("string").alias("_lang"), F.col(text).alias("_text"),
        ((F.xxhash64(F.col(key), F.lit(11)) % (1 << 30) + (1 << 30)) / float(1 << 31)).alias("_place"))
    counts = labelled.groupBy("_lang").agg(F.count(F.lit(1)).alias("n"), F.min("_place").alias("first")).collect()
    if not counts:
        return train([], [])
    share = min(per_language, max(1, most // len(counts)))
    limits = docs.sparkSession.createDataFrame(
        [(row["_lang"], max(share / row["n"], row["first"])) for row in counts], "_lang string, _limit double")

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda value: spread_windows(value).tobytes())

    sample = (labelled.join(limits, "_lang").filter(F.col("_place") <= F.col("_limit"))
              .select("_lang", "_place", F.xxhash64("_text").alias("_tie"), F.pandas_udf(cut, "binary")("_text").alias("_rows"))
              .orderBy("_place", "_tie").limit(2 * share * len(counts)).collect())
    return train([np.frombuffer(row["_rows"], np.uint8).reshape(-1, WINDOW + _REACH) for row in sample],
                 [row["_lang"] for row in sample])


def identify_language(docs: DataFrame, net: ByteNetwork, text: str = "text", into: str = "language") -> DataFrame:
    """Add the struct ``into``: ``lang_pred`` and ``score``, the mean probability over all windows.

    Every byte of the text is scored.  Null texts and texts without a letter get ``und`` and score
    0.  All rows and columns stay; a column already named ``into`` is replaced.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value in batch:
                if not value or not net.languages or not _LETTER.search(value):
                    found.append((UNKNOWN, 0.0))
                    continue
                mean = net.probabilities(windows(value)).mean(axis=0)
                best = int(mean.argmax())
                found.append((net.languages[best], min(1.0, float(mean[best]))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    udf = F.pandas_udf(run, "lang_pred string, score double").asNondeterministic()
    return docs.withColumn(into, udf(F.col(text)))
