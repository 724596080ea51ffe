"""Quality classifier: logistic regression over hashed word n-grams.

Every word counts twice, as its text and as its shape (letter case, digits and
punctuation), since most words of a large corpus are rare but their shapes are
not.  Runs of up to three shapes and two words are hashed into a fixed table of
weights.  Learning follows the regularised leader: each coordinate has its own
step size, and weights without evidence stay zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.encoding import Memo

BITS = 18
_SHAPES = ((re.compile("[A-ZÀ-ÖØ-Þ]+"), "A"), (re.compile("[^\\W\\dA]+"), "a"), (re.compile(r"\d+"), "0"))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _code(unit: str) -> int:
    """32 bits of the shape above 32 bits of the word."""
    shape = unit
    for pattern, sign in _SHAPES:
        shape = pattern.sub(sign, shape)
    return crc32(shape.encode()) << 32 | crc32(unit.lower().encode())


_CODES = Memo(_code, 300_000)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the weight table that a text touches, and the share of its n-grams in each."""
    units = (text or "").split()
    codes = np.fromiter(map(_CODES.__getitem__, units), np.uint64, len(units))
    word, shape = codes & np.uint64(0xFFFFFFFF), codes >> np.uint64(32)
    shape[1:][word[1:] == word[:-1]] = 1  # a word said twice
    grams = [word + np.uint64(3), shape + np.uint64(5 << 32)]
    grams += [word[:-1] * _MIX + word[1:], shape[:-1] * _MIX + shape[1:] + np.uint64(7)]
    grams.append((shape[:-2] * _MIX + shape[1:-1]) * _MIX + shape[2:] + np.uint64(11))
    cells = (np.concatenate(grams) * _MIX >> np.uint64(64 - BITS)).astype(np.int64)
    found, count = np.unique(cells, return_counts=True)
    return found, count / max(1, len(units))


class Leader:
    """Follow-the-regularised-leader state of a logistic regression."""

    def __init__(self, rate: float = 3.0, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / ((1 + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, cells: np.ndarray, values: np.ndarray, label: float) -> None:
        at, x = np.append(cells, 1 << BITS), np.append(values, 1.0)
        w = self.weights(at)
        g = (_logistic(w @ x) - label) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] += g * g


def _logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def train(labelled: DataFrame, sample: int = 16_000, shards: int = 8, passes: int = 3) -> np.ndarray:
    """Weights from ``labelled`` (doc_id, text, label 0 or 1), the last one being the constant.

    At most about ``sample`` rows, chosen by a hash of doc_id, are learned from.
    They are dealt to ``shards`` learners, whose weights are averaged.  Rows with
    a null label are ignored; without any rows all weights are zero, which scores
    every text 0.5.
    """
    rows = labelled.where("label is not null").select("doc_id", "text", F.col("label").cast("double"))
    mixed = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20))
    share = min(1.0, sample / max(1, rows.count()))
    rows = rows.withColumn("order", mixed).where(F.col("order") < int(share * (1 << 20)))

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        leader = Leader()
        part = part.sort_values(["order", "doc_id", "text"])
        seen = [(*features(t), y) for t, y in zip(part["text"], part["label"])]
        for _ in range(passes):
            for row in seen:
                leader.learn(*row)
        return pd.DataFrame({"weights": [leader.weights().astype(np.float32).tobytes()]})

    learned = rows.groupBy(F.col("order") % shards).applyInPandas(learn, "weights binary").collect()
    found = [np.frombuffer(r.weights, np.float32) for r in learned]
    return np.mean(found, axis=0) if found else np.zeros((1 << BITS) + 1, np.float32)


def score(text: Column, weights: np.ndarray) -> Column:
    """How likely label 1 is, from 0 to 1; null and empty texts get the constant's score."""
    kept = np.flatnonzero(weights)
    packed = kept.astype(np.int32), weights[kept].astype(np.float32)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros((1 << BITS) + 1)
        table[packed[0]] = packed[1]
        for texts in batches:
            pairs = map(features, texts)
            yield pd.Series([_logistic(table[c] @ x + table[-1]) for c, x in pairs], dtype=float)

    return scores(text)
