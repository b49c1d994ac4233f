"""Finds all texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

MinHash signatures are cut into bands. The number of bands follows from the rows in a band, the threshold
and the target recall. Texts that agree on a band meet in a bucket, where every pair is verified on its full
shingle sets.

No group of copies grows into one task or into rows of pairs:

* Texts with equal shingle sets are one text with a count from the start.
* A large bucket is dealt into blocks, and each pair of blocks is compared in a task of its own.
* A task returns one row for each text with links, which has the number of links and one text of its group.

The result has one row per document: its class (the lowest id among all documents that links connect) and
its number of links (documents that are similar to it itself). Words are lower-case runs of characters
other than white space. A text of fewer than five words is one shingle. A null or empty text has no links
and is its own class. A document without an id takes the class of its text.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import WordMemo, as_bytes, blocks, documents, stored

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
ROWS = 4
#: Texts in a block of a large bucket, on average.
BLOCK_TEXTS = 1500


def bands_for(threshold: float, recall: float, rows: int = ROWS) -> int:
    """Bands of ``rows`` values that find a pair at the threshold with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


BANDS = bands_for(THRESHOLD, RECALL)
_draw = np.random.default_rng(5)
MULTIPLIERS = _draw.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
PLACES = _draw.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w.lower()) for w in words], np.uint64)


def shingles(texts: list[bytes], memo: WordMemo) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    found = []
    for codes in memo.codes(text.split() for text in texts):
        word = memo.values[codes]
        count = max(len(word) - WORDS + 1, min(len(word), 1))
        total = np.zeros(count, np.uint64)
        for place, factor in enumerate(PLACES[: len(word)]):
            total += word[place : place + count] * factor
        total ^= total >> np.uint64(31)
        found.append(np.unique(total * MULTIPLIERS[0]))
    return found


def _key(shingle_set: np.ndarray) -> int | None:
    """One number for a set of shingles; None for the empty set."""
    return xxhash.xxh3_64_intdigest(shingle_set.tobytes()) - (1 << 63) if len(shingle_set) else None


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = WordMemo(_hashes)
    for batch in batches:
        texts = as_bytes(batch["text"])
        for part in blocks(map(len, texts)):
            sets = shingles(texts[part], memo)
            full = [x for x in sets if len(x)]
            least = np.zeros((len(full), BANDS * ROWS), np.uint64)
            if full:
                all_, starts = np.concatenate(full), np.cumsum([0, *map(len, full[:-1])])
                for k, factor in enumerate(MULTIPLIERS):
                    mixed = all_ * factor
                    least[:, k] = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(29)), starts)
            bands = (least * PLACES[np.arange(BANDS * ROWS) % ROWS]).reshape(-1, BANDS, ROWS).sum(2) >> np.uint64(33)
            each = iter(bands.astype(np.int32))
            rows = pa.array([next(each) if len(x) else None for x in sets], pa.list_(pa.int32()))
            ids, text_keys = (batch[name][part.start : part.stop] for name in ("doc_id", "text_key"))
            columns = [ids, text_keys, pa.array(map(_key, sets), pa.int64()), rows]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "key", "bands"])


def _linked(sets: list[np.ndarray], split: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (one before, one from ``split``; or any two if it is 0) that reach the threshold."""
    sizes = np.array([len(x) for x in sets], np.float32)
    shared, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    keep = times[column] > 1
    order = np.argsort(column[keep], kind="stable")
    row, column = row[keep][order], np.unique(column[keep][order], return_inverse=True)[1]
    left, right = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    common = np.zeros((len(sizes[left]), len(sizes[right])), np.float32)
    for start in range(0, column.max(initial=-1) + 1, 2048):
        part = slice(*np.searchsorted(column, [start, start + 2048]))
        has = np.zeros((len(sets), min(column[-1] + 1 - start, 2048)), np.float32)
        has[row[part], column[part] - start] = 1
        common += has[left] @ has[right].T
    enough = common >= threshold * (sizes[left][:, None] + sizes[right] - common) - 1e-3
    a, b = np.nonzero(enough if split else np.triu(enough, 1))
    return a, b + split


def verify(
    band: int, split: int, keys: np.ndarray, copies: np.ndarray, bands: np.ndarray, sets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts of one bucket with links, a text of their group, and the number of linked documents.

    ``split`` divides two blocks of a large bucket. A pair that met in an earlier band is left to that band.
    """

    def met(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # Band by band, as a block of near copies has millions of pairs.
        before = np.zeros(len(a), bool)
        for values in bands.T[:band]:
            before |= values[a] == values[b]
        return before

    if len(keys) <= 64:
        a, b = np.triu_indices(len(keys), 1)
        if met(a, b).all():
            return keys[:0], keys[:0], copies[:0]
    a, b = _linked(sets, split, THRESHOLD)
    new = ~met(a, b)
    a, b = a[new], b[new]
    links = np.bincount(a, copies[b], len(keys)) + np.bincount(b, copies[a], len(keys))
    root, before = np.arange(len(keys)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, b, root[a])
        np.minimum.at(root, a, root[b])
    has = links > 0
    return keys[has], keys[root[has]], links[has].astype(np.int64)


def verify_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify buckets whose rows follow each other; one may go on in the next batch."""
    rest: pa.Table | None = None

    def checked(rows: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
        number = lambda name: rows[name].to_numpy()
        band, key, copies, own = number("band"), number("key"), number("copies"), number("block") != number("low")
        bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        sets, found = rows["shingles"].to_pylist(), []
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            at = start + np.unique(key[start:end], return_index=True)[1]
            at = at[np.argsort(own[at], kind="stable")]
            split = int((~own[at]).sum()) if number("low")[start] != number("high")[start] else 0
            if len(at) > 1 and split < len(at) and (split or not own[at].any()):
                shingle_sets = [np.frombuffer(sets[i], np.uint32) for i in at]
                found.append(verify(band[start], split, key[at], copies[at], bands[at], shingle_sets))
        columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["key", "root", "links"])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest else rows
        names = np.column_stack([rows[c].to_numpy() for c in ("band", "value", "low", "high")])
        ends = np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1
        if len(ends):
            yield checked(rows.slice(0, ends[-1]), ends)
        rest = rows.slice(ends[-1] if len(ends) else 0)
    if rest:
        yield checked(rest, np.array([len(rest)]))


def components(edges: DataFrame) -> DataFrame:
    """The lowest node that each node of ``edges`` (key, root) is connected to, as (key, class)."""
    both = stored(edges.union(edges.select("root", "key")).distinct(), "links")
    found = stored(both.groupBy("key").agg(F.least("key", F.min("root")).alias("class")), "classes")
    while True:
        near = both.join(found.withColumnRenamed("key", "root"), "root").groupBy("key").agg(F.min("class").alias("near"))
        new = found.join(near, "key").select("key", "class", F.least("class", "near").alias("near"))
        jump = found.select(F.col("key").alias("near"), F.col("class").alias("far"))
        new = stored(new.join(jump, "near").select("key", F.col("class").alias("old"), F.col("far").alias("class")), "classes")
        if new.where("old <> class").isEmpty():
            return new.drop("old")
        found = new.drop("old")


def link(docs: DataFrame) -> DataFrame:
    """Each document's class and number of links, as (doc_id, text_key, class_id, n_links).

    ``text_key`` is the ``xxhash64`` of the text, which tells rows with the same id apart.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    sketched = stored(keyed.mapInArrow(sketch, f"doc_id {kind}, text_key long, key long, bands array<int>"), "sketches")
    texts = sketched.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.min("bands").alias("bands")
    )
    texts = stored(texts, "texts")
    banded = texts.select("key", F.posexplode("bands").alias("band", "value"))
    full = banded.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    buckets = banded.join(full, ["band", "value"]).groupBy("key").agg(
        F.collect_list(F.struct("band", "value", F.ceil(F.col("size") / BLOCK_TEXTS).cast("int").alias("parts"))).alias("buckets")
    )
    wanted = texts.join(buckets, "key")

    @F.arrow_udf("key long, shingles binary")
    def shingle_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = WordMemo(_hashes)
        for batch in batches:
            texts = as_bytes(batch)
            sets = [x for part in blocks(map(len, texts)) for x in shingles(texts[part], memo)]
            short = pa.array([(x >> np.uint64(32)).astype(np.uint32).tobytes() for x in sets], pa.binary())
            yield pa.StructArray.from_arrays([pa.array(map(_key, sets), pa.int64()), short], ["key", "shingles"])

    sets = docs.join(wanted, "doc_id").withColumn("set", shingle_set("text")).where("set.key = key")
    members = sets.select("key", "copies", "bands", "set.shingles", F.explode("buckets").alias("bucket"))
    members = members.select("key", "copies", "bands", "shingles", "bucket.*")
    members = members.withColumn("block", F.pmod(F.xxhash64("key"), "parts").cast("int"))
    members = members.withColumn("against", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.withColumns({"low": F.least("block", "against"), "high": F.greatest("block", "against")})
    bucket = ["band", "value", "low", "high"]
    found = members.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(verify_buckets, "key long, root long, links long")
    found = stored(found, "linked-texts")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    classes = components(found.where("key <> root").select("key", "root")).join(texts.select("key", "doc_id"), "key")
    lowest = classes.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(lowest, "class").select("key", "class_id")
    classes = texts.join(classes, "key", "left").join(links, "key", "left").select(
        "key", F.coalesce("class_id", "doc_id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return sketched.join(classes, "key", "left").select(
        "doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return link(documents(spark, data_dir)).drop("text_key")
