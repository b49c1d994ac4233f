"""Ranks all documents for each of many queries by BM25, and skips blocks of postings that cannot matter.

Documents are indexed in shards. When a query first needs a term's posting list, the list is dealt into blocks of
similar documents. Each block has a summary: for each term that stands in a query together with this one, the highest
value in any of its documents. Value and summary are whole numbers, so a query's product with the summary is an
exact upper bound for the block. A block is skipped only if that bound is below the query's k-th best score so far.
Terms are taken by falling weight, and a query ends once all terms that are left cannot reach that score together.
What is skipped never changes the result.

Similarity is measured on short random projections of the documents. It only shapes the blocks.

Spark counts terms and document frequencies over whole texts, deals documents to tasks and merges their best hits.
Only terms of the queries are kept. Queries are handled in parts of about ``PART_BYTES`` of text, and each part is
broadcast with its vocabulary. A document of any length counts whole.

A null or empty text has no terms; such a query has no hits, and such a document is never one. Equal scores are ranked
by document id, repeated documents are ranked one by one, and repeated query rows count once. Different texts with one
query id are ranked apart, each from 1. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import as_bytes, blocks, documents, stored, sums

MOST_HITS = 20
#: Query text that is broadcast at once, documents in a shard and in a block of postings.
PART_BYTES = 20_000_000
SHARD = 20_000
BLOCK = 64
PROJECTION = 16

#: Terms are runs of digits, letters and all that is not ASCII; only A-Z are lowered.
_kept = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 0x80 and b in _kept else b if b in _kept else 0x20 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Queries:
    """Queries as numbered terms, counted from 1, with how often each stands there."""

    def __init__(self, texts: list[bytes]):
        self.numbers: dict[bytes, int] = {}
        number = lambda term: self.numbers.setdefault(term, len(self.numbers) + 1)
        found = [np.unique(np.array([number(t) for t in terms(text)], np.int32), return_counts=True) for text in texts]
        self.terms, self.times = [x[0] for x in found], [x[1] for x in found]
        self.size = len(self.numbers) + 1

    def companions(self) -> list[np.ndarray]:
        """For each term, all terms of the queries that have it."""
        lengths = np.array([len(x) for x in self.terms], np.int64)
        query = np.repeat(np.arange(len(lengths)), lengths)
        term = np.concatenate([*self.terms, np.zeros(0, np.int32)])
        order = np.argsort(term, kind="stable")
        held_by = np.split(query[order], np.searchsorted(term[order], np.arange(1, self.size)))
        return [np.unique(np.concatenate([np.zeros(0, np.int32), *(self.terms[q] for q in queries)])) for queries in held_by]


class Shard:
    """An index of some documents: the values of their terms, by document and by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, term: np.ndarray, value: np.ndarray, companions: list[np.ndarray]):
        self.ids, self.term, self.value, self.companions = ids, term, value, companions
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        order = np.argsort(term, kind="stable")
        self.holder = np.repeat(np.arange(len(ids)), lengths)[order]
        self.lists = np.searchsorted(term[order], np.arange(len(companions) + 1))
        self.highest = np.zeros(len(companions), np.int64)
        np.maximum.at(self.highest, term, value)
        directions = np.random.default_rng(0).standard_normal((len(companions), PROJECTION), np.float32)
        parts = [slice(0, 0), *blocks(lengths.tolist(), 1_000_000)]
        self.projected = np.concatenate([self._project(directions, part) for part in parts])
        self.blocks: dict[int, tuple] = {}

    def _project(self, directions: np.ndarray, part: slice) -> np.ndarray:
        at, _ = self.entries(np.arange(part.start, part.stop))
        found = sums(directions[self.term[at]] * self.value[at, None], self.lengths[part])
        return (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the terms of ``docs`` stand, and for each the place of its document in ``docs``."""
        lengths = self.lengths[docs]
        owner = np.repeat(np.arange(len(docs)), lengths)
        return np.arange(len(owner)) + (self.starts[docs] - np.cumsum(lengths) + lengths)[owner], owner

    def blocked(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The posting list of a term in blocks of similar documents, and the summary of each block."""
        if term not in self.blocks:
            docs = self.holder[self.lists[term] : self.lists[term + 1]]
            centres = self.projected[docs[::BLOCK]]
            block = np.concatenate([(self.projected[docs[i : i + SHARD]] @ centres.T).argmax(1) for i in range(0, len(docs), SHARD)])
            column = np.full(len(self.companions), -1)
            column[self.companions[term]] = np.arange(len(self.companions[term]))
            at, owner = self.entries(docs)
            shared = column[self.term[at]] >= 0
            at, owner = at[shared], owner[shared]
            summary = np.zeros((len(centres), len(self.companions[term])), np.int64)
            np.maximum.at(summary, (block[owner], column[self.term[at]]), self.value[at])
            order = np.argsort(block, kind="stable")
            self.blocks[term] = np.split(docs[order], np.searchsorted(block[order], np.arange(1, len(centres)))), summary
        return self.blocks[term]

    def search(self, query: np.ndarray, weights: np.ndarray, best: "Best") -> None:
        """Offer all documents to ``best`` that may be among the query's hits."""
        most = weights * self.highest[query]
        order = np.argsort(-most, kind="stable")
        order = order[most[order] > 0]
        query, weights, most = query[order], weights[order], most[order]
        left = np.cumsum(most[::-1])[::-1]
        weight = np.zeros(len(self.companions), np.int64)
        weight[query] = weights
        unseen = np.ones(len(self.ids), bool)
        for i, term in enumerate(query.tolist()):
            if left[i] < best.least:
                return
            docs, summary = self.blocked(term)
            # Documents with an earlier term are seen by now, so only the terms from here on count.
            bound = summary[:, np.searchsorted(self.companions[term], query[i:])] @ weights[i:]
            promising = np.argsort(-bound, kind="stable")
            start, size = 0, 1
            while start < len(promising) and bound[promising[start]] >= best.least:
                some = promising[start : start + size]
                new = np.concatenate([docs[b] for b in some[bound[some] >= best.least]])
                new = new[unseen[new]]
                unseen[new] = False
                at, _ = self.entries(new)
                if len(new):
                    scores = np.add.reduceat(weight[self.term[at]] * self.value[at], np.cumsum(self.lengths[new]) - self.lengths[new])
                    best.offer(self.ids[new], scores)
                start, size = start + size, 2 * size


class Best:
    """The highest scores above 0 so far; the lower id wins a tie."""

    def __init__(self, most: int):
        self.most, self.least = most, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort((ids, -scores))[: self.most]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.most:
            self.least = int(self.scores[-1])


def term_weights(held_by: np.ndarray, docs: int) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for df in held_by.tolist()], np.int64)


def term_values(times: np.ndarray, lengths: np.ndarray, docs: int, words: int) -> np.ndarray:
    """What a term adds per unit of weight, from how often it stands in a document and that document's length."""
    norm = 75 + np.array([25 * n * docs // words for n in lengths.tolist()], np.int64)
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def count_terms(docs: DataFrame, queries: Queries) -> DataFrame:
    """Every document with a term: its length in terms, and which query terms it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            texts = as_bytes(batch["text"])
            for part in blocks(map(len, texts)):
                words = list(map(terms, texts[part]))
                found = [np.unique(np.fromiter(filter(None, map(number, x)), np.int32), return_counts=True) for x in words]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][part.start : part.stop], pa.array(map(len, words), pa.int64()),
                    pa.array([x.tobytes() for x, _ in found]), pa.array([n.astype(np.int32).tobytes() for _, n in found]),
                ], ["doc_id", "words", "terms", "times"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, words long, terms binary, times binary")
    return stored(counted.where("words > 0"), "query-terms")


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents have each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_by = np.zeros(size, np.int64)
        for batch in batches:
            held_by += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int32), minlength=size)
        term = np.flatnonzero(held_by)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held_by[term])], ["term", "held_by"])

    found = counted.select("terms").mapInArrow(count, "term long, held_by long").groupBy("term").agg(F.sum("held_by").alias("held_by")).toArrow()
    held_by = np.zeros(size, np.int64)
    held_by[found["term"].to_numpy()] = found["held_by"].to_numpy()
    return held_by


def search_part(docs: DataFrame, texts: list[bytes], most: int) -> DataFrame:
    """The best documents for each of some queries, by the query's place in ``texts``."""
    queries = Queries(texts)
    counted = count_terms(docs, queries)
    total = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    weights = term_weights(document_frequencies(counted, queries.size), total["docs"])
    shared = docs.sparkSession.sparkContext.broadcast((queries.terms, queries.times, queries.size))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = Queries([])
        asked.terms, asked.times, asked.size = shared.value
        companions = asked.companions()
        best = [Best(most) for _ in asked.terms]

        def search(rows: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(rows)
            join = lambda name: np.frombuffer(b"".join(rows[name].to_pylist()), np.int32)
            lengths = np.array([len(x) // 4 for x in rows["terms"].to_pylist()], np.int64)
            words = np.repeat(rows["words"].to_numpy(), lengths)
            value = term_values(join("times").astype(np.int64), words, total["docs"], total["words"])
            shard = Shard(rows["doc_id"].to_numpy(), lengths, join("terms"), value, companions)
            for query, times, found in zip(asked.terms, asked.times, best, strict=True):
                shard.search(query, weights[query] * times, found)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(x.num_rows for x in waiting) >= SHARD:
                search(waiting)
                waiting = []
        if waiting:
            search(waiting)
        for i, found in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array([i] * len(found.ids), pa.int32()), pa.array(found.ids), pa.array(found.scores)], ["query", "doc_id", "score"])

    return counted.mapInArrow(look, "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, most: int = MOST_HITS) -> DataFrame:
    """The ``most`` best documents for each of ``queries``, which has an ``id`` and a ``text``."""
    spark = docs.sparkSession
    queries = queries.where("text is not null").select("id", "text").distinct()
    parts = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    found = []
    for part in range(parts):
        asked = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        hits = search_part(docs, as_bytes(asked["text"].combine_chunks()), most)
        hits = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
        numbered = spark.createDataFrame(asked.select(["id"]).append_column("query", pa.array(range(asked.num_rows), pa.int32())))
        found.append(hits.join(F.broadcast(numbered), "query").select("id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best documents for every benchmark item."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    return search(documents(spark, data_dir), items).withColumnRenamed("id", "item_id")
