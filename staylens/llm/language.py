"""Language identification with error-correcting output codes.

Every language has a binary codeword.  One binary classifier per code bit weighs the hashed three-byte sequences of a
text: the log-odds of a sequence among the languages with the bit set against those without it.  The codeword with the
smallest total logistic loss against the bit scores names the language, so single bits may err.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.hashing import byte_pieces

SLOTS = 1 << 16
UNKNOWN = "und"
SMOOTHING = 2000.0  # background sequences mixed into each language's counts
SHARPNESS = 6.0
AMBIGUOUS_BELOW = 0.5  # share of the likelihood that the nearest codeword needs

_FOLD = np.arange(256, dtype=np.int32)
_FOLD[65:91] = _FOLD[97:123]
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32


def _sequences(data: np.ndarray) -> np.ndarray:
    """A slot for every three-byte sequence: letters without case, everything else in ASCII as a space."""
    b = _FOLD[data]
    return ((b[:-2] * 40503) ^ (b[1:-1] * 9973) ^ (b[2:] * 257)) & (SLOTS - 1)


def _slots(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The slot of the sequence at every byte; ``SLOTS``, which weighs nothing, where it would reach into the next text."""
    slots = np.full(len(data), SLOTS, dtype=np.int32)
    if len(data) > 2:
        slots[:-2] = _sequences(data)
    ends = np.append(starts[1:], len(data))
    slots[ends - 1] = slots[ends - 2] = SLOTS
    return slots


@dataclass
class LanguageModel:
    names: list[str]
    code: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # slots x bits, and a last row of zeros


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of -1 and 1 that differ in many bits: all splits for few languages, the best random code for more."""
    if n <= 6:
        splits = range(1, 2 ** max(n - 1, 1))
        return np.array([[1 if i == n - 1 or s >> i & 1 == 0 else -1 for s in splits] for i in range(n)])
    rng, bits = np.random.default_rng(11), int(np.ceil(10 * np.log2(n)))
    codes = [rng.choice([-1, 1], (n, bits)) for _ in range(50)]
    apart = [np.max((c @ c.T)[~np.eye(n, dtype=bool)]) for c in codes]
    return codes[int(np.argmin(apart))]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for frame in batches:
        for name, own in frame.groupby("lang"):
            total = counts.setdefault(name, np.zeros(SLOTS, dtype=np.int64))
            for data, starts, _ in byte_pieces(own["text"]):
                total += np.bincount(_slots(data, starts), minlength=SLOTS + 1)[:SLOTS]
    for name, total in counts.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": name, "slot": used, "n": total[used]})


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled(text, lang)`` that has both.

    The rows are counted where they lie; the driver gets one number per language and slot, whatever their number.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    summed = rows.mapInPandas(_count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = summed.toPandas()
    names = sorted(found["lang"].unique())
    counts = np.zeros((len(names), SLOTS))
    for i, name in enumerate(names):
        own = found[found["lang"] == name]
        counts[i, own["slot"].to_numpy()] = own["n"].to_numpy()
    code = codewords(len(names))
    usual = counts.sum(0) / max(counts.sum(), 1)
    share = (counts + SMOOTHING * usual) / (counts.sum(1, keepdims=True) + SMOOTHING)
    weights = np.zeros((SLOTS + 1, code.shape[1] if names else 0), dtype=np.float32)
    seen = np.flatnonzero(usual)
    for bit in range(weights.shape[1]):
        one, zero = code[:, bit] > 0, code[:, bit] < 0
        if zero.any() and one.any():
            weights[seen, bit] = np.log(share[one][:, seen].mean(0) / share[zero][:, seen].mean(0))
    return LanguageModel(names, code, weights)


def decoded(model: LanguageModel, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each row of bit scores, and its share of the likelihood over all codewords."""
    loss = np.logaddexp(0, -bits[:, None, :] * model.code[None, :, :]).sum(2)
    likely = np.exp(loss.min(1, keepdims=True) - loss)
    return loss.argmin(1), likely.max(1) / likely.sum(1)


def predicted(model: LanguageModel, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The language and its score for each of ``texts``."""
    total, n = np.zeros((len(texts), model.weights.shape[1])), np.zeros(len(texts))
    for data, starts, where in byte_pieces(texts):
        np.add.at(total, where, np.add.reduceat(model.weights[_slots(data, starts)], starts, axis=0))
        np.add.at(n, where, np.diff(np.append(starts, len(data))))
    if not model.names or not len(texts):
        return np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool)
    best, share = decoded(model, SHARPNESS * total / (n[:, None] + 4))
    return np.where(lettered, np.array(model.names, dtype=object)[best], UNKNOWN), np.where(lettered, share, 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Only ``text`` enters a prediction.  A null text, or one without a letter, is ``und`` with score 0 and ambiguous, as
    is every text under a model that saw no labelled rows.  A text whose nearest codeword holds less than
    ``AMBIGUOUS_BELOW`` of the likelihood is flagged ambiguous and keeps its best guess.  Repeated rows are predicted
    alike; further columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            lang, score = predicted(model, frame["text"])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": lang, "score": score, "ambiguous": score < AMBIGUOUS_BELOW})

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def keep_recognised(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text has a language that is not ambiguous."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, score = predicted(model, batch.column("text").to_pylist())
            yield batch.filter(pa.array(score >= AMBIGUOUS_BELOW))

    return docs.mapInArrow(run, docs.schema)
