"""Quality scores from a factorisation machine over hashed words, text structure and length.

The machine adds a linear term and the pairwise interactions of all features, each pair weighted by the
product of two low-rank vectors. The sum over pairs is half of (sum of vectors) squared minus the sum of
squared vectors, so scoring takes time linear in the number of features.

A null or empty text has no words and is scored from its structure alone. Without labelled documents of
both classes every score is 0.5.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import (
    WordMemo, as_bytes, blocks, documents, labelled_sample, labels, remainder, sums,
)

#: Labelled documents that the machine is fitted on at most.
MOST_LABELLED = 8_000
THRESHOLD = 0.5
WORD_SLOTS = 1 << 14
RANK = 6
EPOCHS = 25

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
MARKS = b"!\"'(),-.:;?"
STRUCTURE = 12


def word_slots(words: list[bytes]) -> np.ndarray:
    return np.array([zlib.crc32(w.lower()) % WORD_SLOTS for w in words], np.int32)


def _structure(text: bytes, codes: np.ndarray) -> list[float]:
    """Ratios between 0 and about 1 that describe how a text is built, and its length."""
    size, words = max(len(text), 1), max(len(codes), 1)
    share = lambda kinds: (len(text) - len(text.translate(None, kinds))) / size
    kinds, times = np.unique(codes, return_counts=True)
    lines = [x for x in text.split(b"\n") if x]
    return [
        np.log1p(len(text)) / 10, np.log1p(len(codes)) / 8, min(size / words / 20, 3), share(UPPER), share(DIGITS), share(SPACE),
        share(SYMBOLS), share(MARKS), len(kinds) / words, times.max(initial=0) / words,
        len(set(lines)) / max(len(lines), 1), min(len(lines) / words * 5, 3),
    ]


def features(texts: list[bytes], memo: WordMemo) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots and values of all texts' features, one text after the other, and how many each has.

    Each text's word features have unit length, so a long text counts no more than a short one.
    """
    slots, values, lengths = [], [], []
    for text, codes in zip(texts, memo.codes(t.split() for t in texts), strict=True):
        slot, times = np.unique(memo.values[codes], return_counts=True)
        weight = np.log1p(times)
        slots += [slot, np.arange(WORD_SLOTS, WORD_SLOTS + STRUCTURE)]
        values += [weight / max(np.sqrt((weight**2).sum()), 1), np.array(_structure(text, codes))]
        lengths.append(len(slot) + STRUCTURE)
    return np.concatenate(slots), np.concatenate(values), np.array(lengths)


@dataclass
class FactorisationMachine:
    """Per slot, one linear weight and ``RANK`` factors."""

    bias: float
    weights: np.ndarray

    def margin(self, slots: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        x = self.weights[slots] * values[:, None]
        total, squares = sums(x, lengths), sums(x[:, 1:] ** 2, lengths)
        return self.bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(1)

    def scores(self, texts: pa.Array, memo: WordMemo) -> np.ndarray:
        docs = as_bytes(texts)
        margins = [self.margin(*features(docs[part], memo)) for part in blocks(map(len, docs))]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *margins]), -30, 30)))


def fit(slots: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, rate: float = 0.05) -> FactorisationMachine:
    """Minimise log loss with Adagrad over mini-batches of 64 texts."""
    draw = np.random.default_rng(7)
    machine = FactorisationMachine(0.0, np.zeros((WORD_SLOTS + STRUCTURE, 1 + RANK)))
    machine.weights[:, 1:] = draw.normal(0, 0.05, (len(machine.weights), RANK))
    seen = np.full_like(machine.weights, 1e-2)
    bias_seen = 1e-2
    for _ in range(EPOCHS if len(set(y)) == 2 else 0):
        order = draw.permutation(len(y))
        for part in np.array_split(order, max(1, len(y) // 64)):
            slot, value = np.concatenate([slots[i] for i in part]), np.concatenate([values[i] for i in part])
            lengths = np.array([len(slots[i]) for i in part])
            miss = 1 / (1 + np.exp(-np.clip(machine.margin(slot, value, lengths), -30, 30))) - y[part]
            doc = np.repeat(np.arange(len(part)), lengths)
            v = machine.weights[slot, 1:]
            total = sums(v * value[:, None], lengths)[doc]
            slope = np.column_stack([value, value[:, None] * (total - v * value[:, None])]) * (miss[doc] / len(part))[:, None]
            used, which = np.unique(slot, return_inverse=True)
            step = np.column_stack([np.bincount(which, slope[:, k], len(used)) for k in range(1 + RANK)])
            step += 1e-5 * machine.weights[used]
            seen[used] += step**2
            machine.weights[used] -= rate * step / np.sqrt(seen[used])
            bias_seen += miss.mean() ** 2
            machine.bias -= rate * miss.mean() / np.sqrt(bias_seen)
    machine.weights = machine.weights.astype(np.float32)
    return machine


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = WordMemo(word_slots)
    for batch in batches:
        docs = as_bytes(batch["text"])
        for part in blocks(map(len, docs)):
            slots, values, lengths = features(docs[part], memo)
            ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (slots.astype(np.int32), values.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([*lists, batch["label"][part.start : part.stop]], ["slots", "values", "label"])


def train(sample: DataFrame) -> FactorisationMachine:
    """Fit on a bounded table of ``text`` and ``label`` (1: good). Only numbers leave the executors."""
    table = sample.mapInArrow(_describe, "slots array<int>, values array<float>, label int").toArrow()
    rows = lambda name: [x.values.to_numpy() for x in table[name]]
    return fit(rows("slots"), rows("values"), table["label"].to_numpy().astype(float))


def score(model: FactorisationMachine, text: str | Column) -> Column:
    """The probability that a text is of good quality."""
    held = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = WordMemo(word_slots)
        for batch in texts:
            yield pa.array(held.value.scores(batch, memo))

    return quality(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; learns from labels of folds 0 and 2 of three."""
    docs = documents(spark, data_dir)
    learnable = labels(spark, data_dir).where(remainder("doc_id", 3) != 1)
    model = train(labelled_sample(docs, learnable, "quality", MOST_LABELLED))
    scored = docs.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
