"""A text-quality classifier: gradient-boosted trees on document statistics.

Texts are reduced to a few statistics each.  The trees are grown on histograms:
every statistic is cut into bins at its quantiles, and a split is chosen from
sums of gradients by bin.  All trees have the same depth, so the model is three
arrays (feature, threshold and leaf value by tree and node) and a whole batch of
documents walks down each tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatework.llm.batches import batch_writer, in_chunks

STATISTICS = ("log_words", "word_length", "distinct_words", "repeated_neighbours", "distinct_pairs",
              "distinct_lines", "words_per_line", "upper", "digits", "stops", "commas", "symbols",
              "other_marks", "distinct_bytes")
SYMBOLS = b"#*$%&|<>"
BINS, DEPTH, TREES, RATE, RIDGE = 64, 4, 60, 0.2, 1.0


def statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of one text; an empty or NULL text has all 0."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), data.split(b"\n")
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    length = len(data)
    stops, commas, symbols = (int(count[list(marks)].sum()) for marks in (b".!?", b",;:", SYMBOLS))
    marks = int(count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum())
    return [np.log(n), length / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            len(set(zip(words, words[1:]))) / n, len(set(lines)) / len(lines), min(n / len(lines), 1e3),
            count[65:91].sum() / length, count[48:58].sum() / length, stops / n, commas / n,
            symbols / n, (marks - stops - commas - symbols) / n, np.count_nonzero(count) / length ** 0.5]


@dataclass(frozen=True)
class Forest:
    """Complete binary trees; node i's children are 2i + 1 and 2i + 2."""
    feature: np.ndarray  # [tree, inner node]
    threshold: np.ndarray  # [tree, inner node]; up to it go left
    value: np.ndarray  # [tree, leaf]
    bias: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities for the rows of ``x``."""
        total, rows = np.full(len(x), self.bias), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):  # all rows are on one level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)] if len(node) else 0
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray) -> Forest:
    """Fit a forest to rows of statistics and their 0/1 labels."""
    n_features, inner = x.shape[1], 2 ** DEPTH - 1
    levels = [np.unique(np.quantile(column, np.linspace(0, 1, BINS))) for column in x.T]
    cuts = [(level[1:] + level[:-1]) / 2 for level in levels]  # midway between neighbouring levels
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    features = np.zeros((TREES, inner), np.int64)
    thresholds = np.full((TREES, inner), np.inf)
    values, margin = np.zeros((TREES, inner + 1)), np.full(len(y), bias)
    slots = bins + np.arange(n_features) * BINS
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian, node = p - y, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            at = (slots + ((node - first) * n_features * BINS)[:, None]).ravel()
            g, h = (np.bincount(at, np.repeat(v, n_features), width * n_features * BINS)
                    .reshape(width, n_features, BINS).cumsum(2) for v in (gradient, hessian))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + RIDGE) + (all_g - g) ** 2 / (all_h - h + RIDGE) - all_g ** 2 / (all_h + RIDGE)
            best = gain.reshape(width, -1).argmax(1)
            for i, (feature, cut) in enumerate(zip(best // BINS, best % BINS)):
                if gain[i, feature, cut] > 1e-9 and cut < len(cuts[feature]):
                    features[tree, first + i], thresholds[tree, first + i] = feature, cuts[feature][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), features[tree, node]] > thresholds[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (gradient, hessian))
        values[tree] = -RATE * g / (h + RIDGE)
        margin += values[tree, leaf]
    return Forest(features, thresholds, values, bias)


def fit(labelled: DataFrame, label: str = "quality") -> Forest:
    """Grow a forest on (text, label) rows, of which there must be a bounded number."""
    ddl = "label int, x array<double>"
    write = batch_writer(ddl)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_chunks(((y.as_py(), statistics(text.as_py())) for batch in batches
                          for text, y in zip(*batch.columns)), write)
    rows = labelled.select("text", F.col(label).cast("int")).mapInArrow(measure, ddl).toPandas()
    if rows.empty:
        return grow(np.zeros((1, len(STATISTICS))), np.array([1]))
    return grow(np.stack(rows.x.to_list()), rows.label.to_numpy())


def score(docs: DataFrame, forest: Forest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row; 0 to 1, higher when the text is more likely good."""
    ddl = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double"
    write = batch_writer(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column(1)]).reshape(-1, len(STATISTICS))
            yield write(list(zip(batch.column(0).to_pylist(), forest.predict(x).tolist())))
    return docs.select(id_col, text_col).mapInArrow(run, ddl)
