"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. A byte that a context has seen gets its
share there. One that it has not seen costs an escape and is then predicted by the next shorter context,
without the bytes already ruled out. The counts are frozen after training, so a text has one exact code
length in each language, and the shortest wins.

Bytes are folded into 32 classes: letters without case, everything else in ASCII, and five classes for
bytes of other letters. Ties go to the language first in alphabetical order.

A text that is null or has no letter is ``und`` with score 0, and so is every text when no language was
learned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import as_bytes, blocks, documents, remainder, sums

UNDETERMINED = "und"
CLASSES = 32
DEPTH = 3


def _byte_class(byte: int) -> int:
    if byte < 128:
        return byte & 31 if chr(byte).isalpha() else 0
    return 27 if byte >= 0xC0 else 28 + (byte & 3)


FOLD = bytes(map(_byte_class, range(256)))


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text, its class with the three before it, packed in 20 bits.

    A text starts and ends with a space; a run of characters that are not letters counts once.
    """
    folded = [b"\0".join(x for x in text.translate(FOLD).split(b"\0") if x) for text in texts]
    data = np.frombuffer(b"".join(b"\0\0\0" + x + b"\0" for x in folded), np.uint8).astype(np.int32)
    code = (data[:-3] << 15) | (data[1:-2] << 10) | (data[2:-1] << 5) | data[3:]
    lengths = np.array([len(x) + 1 for x in folded])
    starts = np.cumsum(lengths + 3) - lengths - 3
    keep = np.ones(len(code) + 3, bool)
    keep[(starts[1:, None] - np.array([3, 2, 1])).ravel()] = False
    return code[keep[: len(code)]], lengths


def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, langs = as_bytes(batch["text"]), np.array(batch["lang"].to_pylist(), object)
        for part in blocks(map(len, docs), 16_000_000):
            for lang in sorted(set(langs[part])):
                own = [text for text, x in zip(docs[part], langs[part], strict=True) if x == lang]
                times = np.bincount(np.concatenate([contexts(own[s])[0] for s in blocks(map(len, own))]))
                code = np.flatnonzero(times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(code)), pa.array(code.astype(np.int32)), pa.array(times[code].astype(np.int64))],
                    ["lang", "code", "times"],
                )


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each class after each context of ``DEPTH`` classes, from the counts of all of them."""
    p = np.full(CLASSES, 1 / CLASSES)
    for depth in range(DEPTH + 1):
        seen = counts.reshape(-1, *[CLASSES] * (depth + 1)).sum(0)
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        rest = np.where(seen > 0, 0, p)
        left = np.maximum(rest.sum(-1, keepdims=True), 1e-12)
        escape = np.where(kinds < CLASSES, kinds, 0)
        here = np.where(seen > 0, seen, escape * rest / left) / np.maximum(total + escape, 1)
        p = np.where(total > 0, here, np.broadcast_to(p, seen.shape))
    return -np.log2(np.maximum(p, 1e-12)).reshape(-1)


@dataclass
class LanguageModel:
    """Learned languages, and the bits of every packed context in each."""

    langs: list[str]
    bits: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language with the shortest code, and its share of the belief."""
        docs, best, share = as_bytes(texts), [np.zeros(0, int)], [np.zeros(0)]
        for part in blocks(map(len, docs), 1_000_000):
            code, lengths = contexts(docs[part])
            bits = sums(self.bits[code], lengths)
            best.append(bits.argmin(1))
            share.append(1 / np.exp2(-np.minimum(bits - bits.min(1, keepdims=True), 1000)).sum(1))
        return np.concatenate(best), np.concatenate(share)


def train(docs: DataFrame) -> LanguageModel:
    """Count the contexts of all texts by ``lang``; rows without a language or text are left out."""
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counted = known.mapInArrow(count_contexts, "lang string, code int, times long")
    table = counted.groupBy("lang", "code").agg(F.sum("times").alias("times")).toArrow()
    names = np.array(table["lang"].to_pylist(), object)
    langs = sorted(set(names))
    bits = np.zeros((CLASSES ** (DEPTH + 1), max(len(langs), 1)), np.float32)
    for k, lang in enumerate(langs):
        counts = np.zeros(len(bits), np.int64)
        counts[table["code"].to_numpy()[names == lang]] = table["times"].to_numpy()[names == lang]
        bits[:, k] = code_lengths(counts)
    return LanguageModel(langs, bits)


def predict(model: LanguageModel, text: str | Column) -> Column:
    """A struct of the predicted ``lang`` and its ``score``."""
    held = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def language(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*held.value.langs, *[UNDETERMINED] * (not held.value.langs)], pa.string())
        for batch in texts:
            best, share = held.value.predict(batch)
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(share)], ["lang", "score"])

    text = F.col(text) if isinstance(text, str) else text
    found, lettered = language(text), text.rlike(r"\p{L}") & F.lit(bool(model.langs))
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(lettered, found).otherwise(unknown)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; learns from folds 0, 1 and 3 of four."""
    docs = documents(spark, data_dir)
    model = train(docs.where(remainder("doc_id", 4) != 2))
    found = docs.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), predict(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
