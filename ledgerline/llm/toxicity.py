"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

Both models spell words byte by byte, each byte given up to seven before it in its word. The longest
contexts have counts of their own in each class. Everything shorter is one backoff distribution with
Kneser-Ney continuation counts over both classes, so an expression that is rare in either class says
little. A text's evidence is the difference of its two log-likelihoods per word, and how much of it comes
from words with strong evidence. A logistic curve fitted on documents that the counts have not seen turns
both into a probability.

A null or empty text, or one without letters, has no evidence and gets the score of the curve's
base rate. Without labelled documents of both classes every score is 0.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import (
    WordMemo, as_bytes, blocks, documents, fit_logistic, labelled_sample, labels, remainder, sums,
)

#: Labelled documents that the models are fitted on at most.
MOST_LABELLED = 12_000
THRESHOLD = 0.3
DISCOUNT = 0.75
#: Log-ratio from which a word counts as strong evidence.
STRONG = 2.5
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each word, and the space that ends it, with up to seven bytes before it.

    Returns the bytes packed into integers and the index of the word each belongs to.
    """
    text = np.frombuffer(b" " + b"".join(w.translate(None, NOT_LETTERS) + b" " for w in words), np.uint8)
    at = np.arange(len(text))
    start = np.maximum.accumulate(np.where(text == 32, at, 0))[:-1]
    word = np.cumsum(text == 32)[:-1] - 1
    back = at[1:] - start
    gram = text[1:].astype(np.uint64)
    for j in range(1, 8):
        before = np.where(back >= j, text[np.maximum(at[1:] - j, 0)], 0)
        gram |= before.astype(np.uint64) << np.uint64(8 * j)
    return gram, word


def count_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = Counter(), Counter()
    for batch in batches:
        for text, label in zip(as_bytes(batch["text"]), batch["label"].to_pylist(), strict=True):
            seen[label].update(text.lower().split())
    grams, counts = [], []
    for label, words in enumerate(seen):
        gram, word = spelled(list(words))
        grams.append(gram)
        times = np.zeros((len(gram), 2), np.int64)
        times[:, label] = np.fromiter(words.values(), np.int64, len(words))[word] if len(words) else 0
        counts.append(times)
    gram, which = np.unique(np.concatenate(grams), return_inverse=True)
    both = np.concatenate(counts)
    sums_ = [np.bincount(which, both[:, k], len(gram)).astype(np.int64) for k in (0, 1)]
    yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), *map(pa.array, sums_)], ["gram", "ordinary", "toxic"])


def _by_context(gram: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Contexts, each gram's context, and the total and the number of kinds that follow each context."""
    context, which = np.unique(gram >> np.uint64(8), return_inverse=True)
    return context, which, np.bincount(which, counts), np.bincount(which, counts > 0)


def _shared_backoff(gram: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of each gram's last byte given at most six before it, over both classes."""
    levels, held = [], gram
    for n in range(7, 0, -1):
        held, times = np.unique(held & np.uint64((1 << 8 * n) - 1), return_counts=True)
        levels.append((n, held, times))
    lower, p = np.zeros(1, np.uint64), np.full(1, 1 / 256)
    for n, held, times in reversed(levels):
        _, which, total, kinds = _by_context(held, times)
        below = p[np.searchsorted(lower, held & np.uint64((1 << 8 * (n - 1)) - 1))]
        p = (np.maximum(times - DISCOUNT, 0) + DISCOUNT * kinds[which] * below) / total[which]
        lower = held
    return p[np.searchsorted(lower, gram & np.uint64((1 << 56) - 1))]


@dataclass
class ToxicityModel:
    """Log-ratios of toxic to ordinary probability by spelling, and by context for unseen spellings."""

    gram: np.ndarray
    ratio: np.ndarray
    context: np.ndarray
    context_ratio: np.ndarray
    curve: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, -30.0]))

    @classmethod
    def from_counts(cls, gram: np.ndarray, counts: np.ndarray) -> "ToxicityModel":
        order = np.argsort(gram)
        gram, counts = gram[order], counts[order]
        backoff, logs, weights = _shared_backoff(gram) if len(gram) else np.zeros(0), [], []
        context = np.zeros(0, np.uint64)
        for k in (0, 1):
            context, which, total, kinds = _by_context(gram, counts[:, k])
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            own = np.maximum(counts[:, k] - DISCOUNT, 0) / np.maximum(total, 1)[which]
            logs.append(np.log(own + weight[which] * backoff))
            weights.append(np.log(weight))
        return cls(gram, (logs[1] - logs[0]).astype(np.float32), context, (weights[1] - weights[0]).astype(np.float32))

    def word_ratios(self, words: list[bytes]) -> np.ndarray:
        gram, word = spelled(words)
        if not len(self.gram) or not len(gram):
            return np.zeros(len(words), np.float32)
        at = np.minimum(np.searchsorted(self.gram, gram), len(self.gram) - 1)
        known = self.gram[at] == gram
        ratio = np.where(known, self.ratio[at], 0)
        rest = np.flatnonzero(~known)
        wanted = gram[rest] >> np.uint64(8)
        at = np.minimum(np.searchsorted(self.context, wanted), len(self.context) - 1)
        ratio[rest] = np.where(self.context[at] == wanted, self.context_ratio[at], 0)
        return np.bincount(word, ratio, len(words)).astype(np.float32)

    def evidence(self, texts: pa.Array, memo: WordMemo) -> np.ndarray:
        """Per text: the log-likelihood difference per word, and its part from strong words."""
        docs, found = as_bytes(texts), []
        for part in blocks(map(len, docs)):
            codes = memo.codes(text.lower().split() for text in docs[part])
            lengths = np.array([len(x) for x in codes])
            ratio = memo.values[np.concatenate(codes)]
            each = np.column_stack([ratio, np.maximum(ratio - STRONG, 0)])
            found.append(sums(each, lengths) / np.maximum(lengths, 1)[:, None])
        return np.concatenate(found) if found else np.zeros((0, 2))

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        scaled = np.column_stack([evidence * EVIDENCE_SCALE, np.ones(len(evidence))])
        return 1 / (1 + np.exp(-np.clip(scaled @ self.curve, -30, 30)))


#: Brings both kinds of evidence per word to the size of a few units.
EVIDENCE_SCALE = 20.0


def train(sample: DataFrame) -> ToxicityModel:
    """Fit on a bounded table of ``text`` and ``label`` (1: toxic).

    Two thirds of the texts give the counts, the others the curve.
    """
    spark = sample.sparkSession
    fold = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(3))
    counted = sample.where(fold != 0).mapInArrow(count_spellings, "gram long, ordinary long, toxic long")
    table = counted.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.column_stack([table["ordinary"].to_numpy(), table["toxic"].to_numpy()]).reshape(-1, 2)
    model = ToxicityModel.from_counts(table["gram"].to_numpy().view(np.uint64), counts)
    held = spark.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(held.value.word_ratios)
        for batch in batches:
            found = held.value.evidence(batch["text"], memo)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T.copy()), batch["label"]], ["mean", "strong", "label"])

    rest = sample.where(fold == 0).mapInArrow(weigh, "mean double, strong double, label int").toArrow()
    y = rest["label"].to_numpy()
    if len(set(y)) == 2:
        x = np.column_stack([rest["mean"].to_numpy(), rest["strong"].to_numpy()]) * EVIDENCE_SCALE
        model.curve = fit_logistic(x, y)
    return model


def score(model: ToxicityModel, text: str | Column) -> Column:
    """The probability that a text is toxic."""
    held = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = WordMemo(held.value.word_ratios)
        for batch in texts:
            yield pa.array(held.value.scores(held.value.evidence(batch, memo)))

    return toxicity(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; learns from labels of folds 0, 1 and 3 of four."""
    docs = documents(spark, data_dir)
    learnable = labels(spark, data_dir).where(remainder("doc_id", 4) != 2)
    model = train(labelled_sample(docs, learnable, "toxic", MOST_LABELLED))
    scored = docs.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
