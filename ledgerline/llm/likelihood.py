"""Text likelihoods under a hidden Markov language model.

The model walks through latent states. Each state emits a word class, and the class emits the word. A class is
the hash of a word's last three bytes, so the table of states and classes has a fixed size, while word
counts cover the whole corpus. The end of a text is a class and a word of its own.

* Baum-Welch passes over all learned texts train the states. Every task adds up its expected counts, and
  Spark sums them. The passes start from a model fitted on one block of texts.
* Within a class, a word seen c times has probability (c - 0.5) / n. The rest is that of an unseen word.
* The scaled forward recursion gives the exact likelihood of a whole text.

Words reach their counts by one join: texts are kept in blocks that list each distinct word once, so a very
common word is one row per block and not one per text.

A null text is empty and has only its end. Rows with repeated or missing ids are scored like any others. If
there is nothing to learn from, every word is unseen.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import as_bytes, blocks, documents, remainder, stored, sums

STATES = 8
CLASSES = 4096
PASSES = 3
DISCOUNT = 0.5
#: Text bytes in a block, which is the unit of work.
TEXT_BLOCK = 12_000_000
#: Tokens of the first block on which the starting model is fitted, and its passes.
WARM_TOKENS, WARM_PASSES = 500_000, 25
#: Tokens in the segments into which Baum-Welch cuts the stream of texts.
SEGMENT = 128
END = b""

BLOCK_ROWS = (
    "doc_ids array<{doc_id}>, held_out array<boolean>, lengths array<int>, codes binary, "
    "words array<long>, classes array<int>, times array<long>"
)


def word_class(word: bytes) -> int:
    return 1 + zlib.crc32(word[-3:] + bytes([len(word) > 3])) % (CLASSES - 1) if word else 0


def in_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Texts as numbered words, with each block's distinct words and their counts in learned texts."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, held = as_bytes(batch["text"]), batch["held_out"].fill_null(False).to_numpy(zero_copy_only=False)
            for part in blocks(map(len, texts), TEXT_BLOCK):
                seen = {END: 0}
                codes = []
                for text in texts[part]:
                    words = text.lower().split()
                    codes.append(np.array([seen.setdefault(w, len(seen)) for w in words] + [0], np.int32))
                lengths = np.array([len(x) for x in codes])
                codes = np.concatenate(codes)
                times = np.bincount(codes[~np.repeat(held[part], lengths)], minlength=len(seen))
                row = [
                    pa.array([batch["doc_id"][part.start : part.stop].to_pylist()], pa.list_(batch["doc_id"].type)),
                    pa.array([held[part].tolist()]), pa.array([lengths], pa.list_(pa.int32())), pa.array([codes.tobytes()]),
                    pa.array([np.array([xxhash.xxh3_64_intdigest(w) for w in seen], np.uint64).view(np.int64)]),
                    pa.array([np.array([word_class(w) for w in seen], np.int32)]), pa.array([times]),
                ]
                yield pa.RecordBatch.from_arrays(row, ["doc_ids", "held_out", "lengths", "codes", "words", "classes", "times"])

    schema = BLOCK_ROWS.format(doc_id=docs.schema["doc_id"].dataType.simpleString())
    numbered = docs.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(number, schema)
    return stored(numbered.withColumn("block", F.monotonically_increasing_id()), "text-blocks")


@dataclass
class HiddenMarkovModel:
    """Start and transition probabilities, and the probability of each class (row) in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, flat: np.ndarray, prior: np.ndarray) -> "HiddenMarkovModel":
        """Normalise expected counts; ``prior`` keeps every class possible in every state."""
        start, move, emit = np.split(flat, [STATES, STATES + STATES**2])
        start, move = start + 1, move.reshape(STATES, STATES) + 1
        emit = emit.reshape(CLASSES, STATES) + 20 * prior[:, None]
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def expected_counts(self, stream: np.ndarray) -> np.ndarray:
        """One Baum-Welch pass over texts that follow each other, each closed by class 0."""
        width = -(-len(stream) // SEGMENT)
        real = np.arange(width * SEGMENT).reshape(width, SEGMENT).T < len(stream)
        seen = np.pad(stream, (0, width * SEGMENT - len(stream))).reshape(width, SEGMENT).T
        first = np.concatenate([[True], stream[:-1] == 0])
        first = np.pad(first, (0, width * SEGMENT - len(stream)), constant_values=True).reshape(width, SEGMENT).T
        start, move, emit = (x.astype(np.float32) for x in (self.start, self.move, self.emit))
        alpha, scale = np.empty((SEGMENT, width, STATES), np.float32), np.empty((SEGMENT, width, 1), np.float32)
        for t in range(SEGMENT):
            ahead = np.where(first[t][:, None], start, alpha[t - 1] @ move) if t else start
            alpha[t] = ahead * emit[seen[t]]
            scale[t] = alpha[t].sum(1, keepdims=True)
            alpha[t] /= scale[t]
        moved, beta = np.zeros((STATES, STATES)), np.ones((width, STATES), np.float32)
        for t in range(SEGMENT - 1, -1, -1):
            if t < SEGMENT - 1:
                behind = emit[seen[t + 1]] * beta / scale[t + 1]
                behind[first[t + 1]] = 0
                moved += alpha[t].T @ behind
                beta = np.where(first[t + 1][:, None], 1, behind @ move.T)
            alpha[t] *= beta
        alpha *= real[:, :, None]
        emitted = np.column_stack([np.bincount(seen.ravel(), alpha[:, :, k].ravel(), CLASSES) for k in range(STATES)])
        return np.concatenate([alpha[first].sum(0), (moved * move).ravel(), emitted.ravel()])

    def log10_likelihoods(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Exact likelihood of each sequence of classes by the scaled forward recursion."""
        order = np.argsort(-lengths, kind="stable")
        at, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
        active = np.searchsorted(-size, -np.arange(size.max(initial=0)), side="left")
        total, alpha = np.zeros(len(lengths)), None
        for t, n in enumerate(active):
            ahead = self.start if alpha is None else alpha[:n] @ self.move
            alpha = ahead * self.emit[classes[at[:n] + t]]
            scale = alpha.sum(1, keepdims=True)
            alpha /= scale
            total[:n] += np.log10(scale[:, 0])
        result = np.empty(len(lengths))
        result[order] = total
        return result


def _stream(codes: bytes, classes: np.ndarray, lengths: np.ndarray, held_out: np.ndarray) -> np.ndarray:
    return classes[np.frombuffer(codes, np.int32)[~np.repeat(held_out, lengths)]]


def train_states(texts: DataFrame, prior: np.ndarray) -> HiddenMarkovModel:
    """Baum-Welch over all learned texts; ``prior`` has each class's share of the words."""
    columns = ["codes", "classes", "lengths", "held_out"]
    unpack = lambda row: _stream(row["codes"], *(np.array(row[c]) for c in columns[1:]))
    draw = np.random.default_rng(11)
    model = HiddenMarkovModel(
        np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES),
        prior[:, None] * draw.uniform(0.5, 1.5, (CLASSES, STATES)),
    )
    model.emit /= model.emit.sum(0)
    first = texts.agg(F.min("block")).first()[0]
    for row in texts.where(F.col("block") == first).select(columns).toArrow().to_pylist():
        sample = unpack(row)[:WARM_TOKENS]
        for _ in range(WARM_PASSES if len(sample) else 0):
            model = HiddenMarkovModel.from_counts(model.expected_counts(sample), prior)
    for _ in range(PASSES):
        held = texts.sparkSession.sparkContext.broadcast(model)

        def add_up(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            total = np.zeros(STATES + STATES**2 + CLASSES * STATES)
            for batch in batches:
                for i in range(batch.num_rows):
                    lists = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in columns[1:])
                    stream = _stream(batch["codes"][i].as_py(), *lists)
                    for at in range(0, len(stream), 1_000_000):
                        total += held.value.expected_counts(stream[at : at + 1_000_000])
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "count"])

        counted = texts.select(columns).mapInArrow(add_up, "place long, count double").groupBy("place").agg(F.sum("count").alias("count"))
        table, flat = counted.toArrow(), np.zeros(STATES + STATES**2 + CLASSES * STATES)
        flat[table["place"].to_numpy()] = table["count"].to_numpy()
        model = HiddenMarkovModel.from_counts(flat, prior)
    return model


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text, learned from the texts that are not held out.

    ``base_score`` is that of add-one word frequencies, ``n_known`` counts the tokens that learned texts
    have, and ``train_tokens`` all tokens of those.
    """
    texts = in_blocks(docs, held_out)
    words = texts.select("block", F.explode(F.arrays_zip("words", "classes", "times")).alias("w")).select("block", "w.*")
    counts = words.groupBy("words").agg(F.sum("times").alias("times"), F.first("classes").alias("classes")).where("times > 0")
    counts = stored(counts, "word-counts")
    by_class = counts.groupBy("classes").agg(F.sum("times").alias("times"), F.count("*").alias("kinds")).toArrow()
    total, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    total[by_class["classes"].to_numpy()] = by_class["times"].to_numpy()
    kinds[by_class["classes"].to_numpy()] = by_class["kinds"].to_numpy()
    tokens, vocabulary = int(total.sum()), int(kinds.sum())
    model = train_states(texts, (total + 1) / (tokens + CLASSES))
    held = texts.sparkSession.sparkContext.broadcast(model)

    def weigh(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        row = texts.iloc[0]
        names, classes, lengths = (np.asarray(row[c]) for c in ("words", "classes", "lengths"))
        times = np.zeros(len(names))
        order = np.argsort(names)
        times[order[np.searchsorted(names, known["words"].to_numpy(), sorter=order)]] = known["times"].to_numpy()
        n, v = np.maximum(total[classes], 1), kinds[classes]
        own = np.where(times > 0, (times - DISCOUNT) / n, np.where(v > 0, DISCOUNT * v / n, 1))
        own[classes == 0] = 1
        codes = np.frombuffer(row["codes"], np.int32)
        each = np.column_stack([times > 0, np.log10((times + 1) / (tokens + vocabulary + 1)), np.log10(own)])
        found = sums(each[codes], lengths)
        return pd.DataFrame({
            "doc_id": row["doc_ids"], "held_out": row["held_out"], "n_tokens": lengths, "n_known": found[:, 0].astype(int),
            "train_tokens": tokens, "base_score": found[:, 1],
            "score": found[:, 2] + held.value.log10_likelihoods(classes[codes], lengths),
        })

    known = words.select(F.col("block").alias("in_block"), "words").join(counts.select("words", "times"), "words")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return texts.drop("times").groupBy("block").cogroup(known.groupBy("in_block")).applyInPandas(
        weigh,
        f"doc_id {doc_id}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; learns from all folds of seven but the third."""
    return score(documents(spark, data_dir), remainder("doc_id", 7) == 2)
