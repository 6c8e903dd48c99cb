"""Document quality from a factorisation machine over words and text structure.

A document's features are its hashed words and one bucket for each of a few
structure figures (length, word length, shares of capitals, digits, symbols and
blanks, line length, shares of distinct words and of words said twice in a row).  The model adds a weight per feature and, for
every pair of features, the product of their low-rank vectors.  The pairs are never
listed: the sum over pairs is half the squared sum minus the sum of squares,
which takes time in proportion to the number of features.

The model is fitted on a sample of at most about ``EXAMPLES`` labelled rows;
scoring covers every row and whole text.  Null and empty texts have structure
figures only and get a score like any other.  Rows with a null label are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm import words as w
from tillsight.llm.common import whole_text
from tillsight.session import ship_package

EXAMPLES = 8000
WORD_FEATURES = 1 << 16
BINS = 24
FACTORS = 8
EPOCHS = 6
# Small samples are gone through more often.
LEAST_STEPS = 400
BATCH = 128
RATE = 0.1
SHRINK = 1e-4

_KINDS = np.zeros((5, 256), bool)
_KINDS[0, ord("A"):ord("Z") + 1] = True
_KINDS[1, ord("0"):ord("9") + 1] = True
_KINDS[2, [c for c in range(33, 127) if not chr(c).isalnum()]] = True
_KINDS[3, [32, *range(9, 14)]] = True
_KINDS[4, ord("\n")] = True
STRUCTURE = 10
FEATURES = WORD_FEATURES + STRUCTURE * BINS


@dataclass
class Features:
    """Feature numbers and values of a block of texts, with the text each belongs to."""
    number: np.ndarray
    value: np.ndarray
    owner: np.ndarray


def _structure(texts: pa.Array, words: w.Words, distinct: np.ndarray, echoes: np.ndarray) -> np.ndarray:
    """One bucket from 0 to ``BINS`` - 1 per text and figure."""
    offsets = w._offsets(texts)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    size = np.diff(offsets)
    ends = offsets[1:] - offsets[0]
    counts = [np.diff(np.concatenate([[0], np.cumsum(kind[raw])])[np.append(0, ends)]) for kind in _KINDS]
    some, total = np.maximum(size, 1), np.diff(np.append(0, words.upto))
    shares = [np.sqrt(c / some) * BINS for c in counts[:4]]
    line = np.log2(1 + size / (counts[4] + 1)) * 1.5
    figures = [*shares, line, np.log2(1 + size) * 1.3, np.log2(1 + total), (size - counts[3]) / np.maximum(total, 1) * 1.5,
               distinct / np.maximum(total, 1) * (BINS - 1),
               np.sqrt(echoes / np.maximum(total, 1)) * 6]  # few buckets: such texts are rare among labelled ones
    return np.clip(np.stack(figures, 1), 0, BINS - 1).astype(np.int64)


def features(texts: pa.Array) -> Features:
    """The features of an array of texts without nulls."""
    words = w.split(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(0, words.upto)))
    echo = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    echoes = np.bincount(owner[1:][echo], minlength=len(texts))
    pair, times = np.unique(owner * WORD_FEATURES + (words.hashes % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    owner, number = np.divmod(pair, WORD_FEATURES)
    value = np.log1p(times)
    norm = np.sqrt(np.bincount(owner, value ** 2, len(texts)))
    structure = _structure(texts, words, np.bincount(owner, minlength=len(texts)), echoes)
    places = structure + np.arange(STRUCTURE) * BINS + WORD_FEATURES
    return Features(np.concatenate([number, places.ravel()]),
                    np.concatenate([value / norm[owner], np.full(places.size, STRUCTURE ** -0.5)]),
                    np.concatenate([owner, np.repeat(np.arange(len(texts)), STRUCTURE)]))


@dataclass
class FactorisationMachine:
    """Bias, one weight and one vector per feature."""
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, x: Features, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of label 1 per text, and the summed vectors they come from."""
        rows = self.vectors[x.number] * x.value[:, None]
        sums = np.stack([np.bincount(x.owner, column, texts) for column in rows.T], 1)
        squares = np.bincount(x.owner, (rows ** 2).sum(1), texts)
        linear = np.bincount(x.owner, self.weights[x.number] * x.value, texts)
        return self.bias + linear + ((sums ** 2).sum(1) - squares) / 2, sums

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(features(texts), len(texts))[0]))


def fit(x: Features, labels: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Fit by logistic loss with AdaGrad steps over small batches."""
    random = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(FEATURES), random.normal(0, 0.05, (FEATURES, FACTORS)))
    if not len(labels):
        return model
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    order = np.argsort(x.owner, kind="stable")
    number, value = x.number[order], x.value[order]
    begin = np.searchsorted(x.owner[order], np.arange(len(labels) + 1))
    seen_w, seen_v = np.full(FEATURES, 1e-2), np.full((FEATURES, FACTORS), 1e-2)
    batches = -(-len(labels) // BATCH)
    for _ in range(max(EPOCHS, LEAST_STEPS // batches)):
        for rows in np.array_split(random.permutation(len(labels)), batches):
            size = begin[rows + 1] - begin[rows]
            at = np.arange(size.sum()) + np.repeat(begin[rows] - np.cumsum(size) + size, size)
            part = Features(number[at], value[at], np.repeat(np.arange(len(rows)), size))
            margin, sums = model.margin(part, len(rows))
            error = (1 / (1 + np.exp(-margin)) - labels[rows])[part.owner] * part.value
            used, place = np.unique(part.number, return_inverse=True)
            step_w = np.bincount(place, error) + SHRINK * model.weights[used]
            pull = error[:, None] * (sums[part.owner] - model.vectors[part.number] * part.value[:, None])
            step_v = np.stack([np.bincount(place, c) for c in pull.T], 1) + SHRINK * model.vectors[used]
            seen_w[used] += step_w ** 2
            seen_v[used] += step_v ** 2
            model.weights[used] -= RATE * step_w / np.sqrt(seen_w[used])
            model.vectors[used] -= RATE * step_v / np.sqrt(seen_v[used])
    return model


def fit_quality(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
                examples: int = EXAMPLES) -> FactorisationMachine:
    """Fit a model on labelled texts, using all of them or a repeatable sample of about ``examples``."""
    labelled = df.where(F.col(label_column).isNotNull())
    share = min(1.0, examples / max(1, labelled.count()))
    draw = F.pmod(F.xxhash64(F.lit("quality"), id_column), F.lit(1_000_000)) < int(share * 1_000_000)
    rows = labelled.where(draw).select(whole_text(text_column).alias("text"), F.col(label_column).cast("double").alias("label"))
    ship_package(df.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in w.blocks(batch.column(0)):
                x = features(texts)
                order = np.argsort(x.owner, kind="stable")
                ends = pa.array(np.searchsorted(x.owner[order], np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(start, len(texts)),
                     pa.ListArray.from_arrays(ends, pa.array(x.number[order].astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(x.value[order].astype(np.float32)))], ["label", "number", "value"])
    found = rows.mapInArrow(extract, "label double, number array<int>, value array<float>").toArrow().combine_chunks()
    label, number, value = (found.column(i).combine_chunks() for i in range(3))
    if isinstance(label, pa.ChunkedArray):
        label, number, value = (pa.concat_arrays(x.chunks) for x in (label, number, value))
    owner = np.repeat(np.arange(len(label)), np.diff(number.offsets.to_numpy()))
    return fit(Features(number.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy().astype(np.float64), owner),
               label.to_numpy())


def add_quality(df: DataFrame, model: FactorisationMachine, text_column: str = "text", output: str = "score") -> DataFrame:
    """Add every row's score: how likely label 1 is, from 0 to 1."""
    ship_package(df.sparkSession)
    small = FactorisationMachine(model.bias, model.weights.astype(np.float32), model.vectors.astype(np.float32))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        column = pa.Array.from_pandas(texts, type=pa.large_string())
        return pd.Series(np.concatenate([small.score(part) for _, part in w.blocks(column)] or [np.zeros(0)]))
    return df.withColumn(output, score(whole_text(text_column)))
