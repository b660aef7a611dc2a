"""Document quality scored by a factorisation machine.

A document is a set of features: its distinct words, hashed, its structure statistics, each cut into steps, and the values
of any metadata columns named in the fit, hashed.  The machine adds a weight per feature and, through low-rank factors, a
weight per pair of features.  The pair sum comes in linear time from the identity  sum_{i<j} <v_i,v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i|^2 x_i^2) / 2.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.hashing import WordHasher, byte_pieces

WORDS = 1 << 14  # slots of hashed words
STEPS = 32  # steps of each statistic
VALUES = 1 << 10  # slots of hashed metadata values
RANK = 6
SAMPLE = 12_000  # labelled documents the machine is fitted on, at most
ACCEPT = 0.7

_CLASS = np.zeros(256, dtype=np.int64)  # 0: punctuation and control
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 4
_CLASS[[9, 11, 12, 13, 32]], _CLASS[10] = 5, 6
_CLASS[[33, 63]], _CLASS[[44, 46, 39, 45, 58, 59]] = 7, 8  # excitement; ordinary punctuation
_KINDS = 9
STATISTICS = 13
FEATURES = WORDS + STEPS * STATISTICS + VALUES


def _statistics(kinds: np.ndarray, n_words: np.ndarray, distinct: np.ndarray, pairs: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Per document, ``STATISTICS`` numbers between 0 and 1."""
    size = np.maximum(kinds.sum(1) - 1, 1)
    shares = np.sqrt(np.minimum(kinds / size[:, None], 1))
    words = np.maximum(n_words, 1)
    length = np.minimum(np.log1p(n_words) / 12, 1)
    mean = np.minimum((size - kinds[:, 5]) / words / 20, 1)
    return np.column_stack([shares, length, mean, distinct / words, np.maximum(pairs / words, lines)])


def _values(metadata: Sequence[str]) -> Column:
    """One feature number per metadata column; null is a value of its own."""
    slots = [F.pmod(F.xxhash64(F.lit(name), F.col(f"`{name}`").cast("string")), F.lit(VALUES)) + (FEATURES - VALUES) for name in metadata]
    return F.array(*slots).cast("array<int>")


def _features(texts: Sequence[str | None], values: Sequence[Sequence[int]], hasher: WordHasher) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct word slots of each text, and the feature numbers of its statistics and metadata ``values``."""
    n = len(texts)
    kinds = np.zeros((n, _KINDS))
    for data, starts, where in byte_pieces(texts):
        own = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(data))))
        np.add.at(kinds, where, np.bincount(own * _KINDS + _CLASS[data], minlength=len(starts) * _KINDS).reshape(-1, _KINDS))
    slots, n_words, distinct, pairs = [], np.zeros(n), np.zeros(n), np.zeros(n)
    i = 0
    for words, ends in hasher.many(texts):
        start = 0
        for end in ends.tolist():
            own = np.sort(words[start:end])
            if len(own):
                new = np.concatenate([[True], own[1:] != own[:-1]])
                n_words[i], distinct[i] = len(own), new.sum()
                two = np.sort(words[start : end - 1] * np.uint64(3) + words[start + 1 : end])
                pairs[i] = np.count_nonzero(two[1:] == two[:-1])
                own = np.unique((own[new] % np.uint64(WORDS)).astype(np.int32))
            slots.append(own.astype(np.int32))
            start, i = end, i + 1
    lines = np.array([_repeated_lines(t) for t in texts])
    stats = _statistics(kinds, n_words, distinct, pairs, lines)
    steps = np.minimum((stats * STEPS).astype(np.int32), STEPS - 1) + WORDS + STEPS * np.arange(STATISTICS, dtype=np.int32)
    return slots, np.column_stack([steps, np.array([*values], dtype=np.int32).reshape(n, -1)]) if n else steps


def _repeated_lines(text: str | None) -> float:
    lines = (text or "").split("\n")
    return 1 - len(set(lines)) / len(lines)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # features
    factors: np.ndarray  # features x rank
    metadata: tuple[str, ...] = ()  # columns whose values are features

    def scores(self, slots: list[np.ndarray], steps: np.ndarray) -> np.ndarray:
        out = np.empty(len(slots))
        table = np.column_stack([self.weights, self.factors, (self.factors**2).sum(1)])
        own = table[steps]
        for i, words in enumerate(slots):
            x = 1 / np.sqrt(max(len(words), 1))
            w = table[words].sum(0)
            linear = w[0] * x + own[i, :, 0].sum()
            both = w[1:-1] * x + own[i, :, 1:-1].sum(0)
            out[i] = self.bias + linear + (both @ both - w[-1] * x * x - own[i, :, -1].sum()) / 2
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _fit(slots: list[np.ndarray], steps: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.08) -> FactorisationMachine:
    """Adaptive gradient descent on the logistic loss."""
    rng, size, own_each = np.random.default_rng(5), FEATURES, steps.shape[1]
    table = np.zeros((size, 1 + RANK))
    table[:, 1:] = rng.normal(0, 0.02, (size, RANK))
    past = np.full_like(table, 1e-3)
    bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at : at + batch]
            lens = np.array([len(slots[r]) for r in rows])
            doc = np.concatenate([np.repeat(np.arange(len(rows)), lens), np.repeat(np.arange(len(rows)), own_each)])
            feature = np.concatenate([*[slots[r] for r in rows], steps[rows].ravel()])
            x = np.concatenate([np.repeat(1 / np.sqrt(np.maximum(lens, 1)), lens), np.ones(len(rows) * own_each)])
            own = table[feature] * x[:, None]
            total = np.column_stack([np.bincount(doc, own[:, f], len(rows)) for f in range(1 + RANK)])
            square = np.bincount(doc, (own[:, 1:] ** 2).sum(1), len(rows))
            score = bias + total[:, 0] + ((total[:, 1:] ** 2).sum(1) - square) / 2
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y[rows]) / len(rows)
            pull = error[doc] * x
            used = np.unique(feature)
            grads = [np.bincount(feature, pull, size)]
            grads += [np.bincount(feature, pull * (total[doc, f] - own[:, f]), size) for f in range(1, 1 + RANK)]
            grad = np.column_stack(grads)[used] + 1e-5 * table[used]
            past[used] += grad**2
            table[used] -= rate * grad / np.sqrt(past[used])
            bias -= rate * float(error.sum())
    return FactorisationMachine(bias, table[:, 0].copy(), table[:, 1:].copy())


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher()
    for frame in batches:
        slots, steps = _features(frame["text"], frame["values"], hasher)
        yield pd.DataFrame({"quality": frame["quality"], "slots": [s.tobytes() for s in slots], "steps": [s.tobytes() for s in steps]})


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, metadata: Sequence[str] = ()) -> FactorisationMachine:
    """Fit on ``docs(doc_id, text)`` that ``labels(doc_id, quality)`` marks 1 (good) or 0.

    With more labelled documents than ``sample``, those with the lowest hashed ids are used; only their hashed features
    reach the driver.  Without any label every document scores 0.5.

    ``metadata`` names further columns of ``docs`` to learn from, such as a site or a file type.  Each value counts as a
    category, null too, so cut numbers into steps first.  Tables to score need the same columns.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = marked.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text", _values(metadata).alias("values")).join(F.broadcast(chosen), "doc_id").drop("doc_id")
    found = rows.mapInPandas(_encode, "quality int, slots binary, steps binary").toPandas()
    if found.empty:
        return FactorisationMachine(0.0, np.zeros(FEATURES), np.zeros((FEATURES, RANK)), tuple(metadata))
    found = found.sort_values(["quality", "steps", "slots"])  # the same fit whatever order tasks finish in
    slots = [np.frombuffer(s, np.int32) for s in found["slots"]]
    steps = np.stack([np.frombuffer(s, np.int32) for s in found["steps"]])
    return replace(_fit(slots, steps, found["quality"].to_numpy(dtype=float)), metadata=tuple(metadata))


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1, higher for better) and ``predicted`` (1 from 0.7 on).

    Only ``text`` and the metadata columns of the fit enter a score.  A null text counts as empty and gets the score of an empty text.  Repeated rows
    score alike; further columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for frame in batches:
            score = machine.scores(*_features(frame["text"], frame["values"], hasher))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": score, "predicted": (score >= ACCEPT).astype(np.int32)})

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), _values(machine.metadata).alias("values"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, score double, predicted int")


def keep_good(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score ``ACCEPT`` or more."""
    values = "_".join(["values", *docs.columns])  # longer than any other name, so it clashes with none

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            score = machine.scores(*_features(batch.column("text").to_pylist(), batch.column(values).to_pylist(), hasher))
            yield batch.filter(pa.array(score >= ACCEPT)).drop_columns([values])

    return docs.withColumn(values, _values(machine.metadata)).mapInArrow(run, docs.schema)
