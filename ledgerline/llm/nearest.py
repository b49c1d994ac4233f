"""Exact nearest neighbours by Hamming distance, with incremental multi-index hashing.

A vector's code has one bit for the sign of each component. Codes are cut into segments of 16 bits, each with
a table of its own. A query looks up its segments, then all values at distance 1 from them, then 2, and so
on. After radius r, every code within segments * (r + 1) - 1 bits has been seen and verified, so the search
ends once the k-th verified distance is within that bound. The result is exact.

The index is dealt into shards that are searched on their own, and the best of all shards are merged. Equal
codes keep their k lowest ids, which is all that can be in a result, so a very common vector stays small.

Ties go to the lower id. A row is its own neighbour at distance 0. Rows without a vector are neither searched
nor found. All vectors need the same number of components; a null component counts as not positive.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
QUERY_STEP = 50
#: Codes in a shard of the index, and queries in a block, at most on average.
SHARD_CODES = 500_000
BLOCK_QUERIES = 20_000

SEGMENT = 16
FLIPS = [
    np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), r)], np.int64) for r in range(SEGMENT + 1)
]


def code(vector: str) -> Column:
    """Packed signs of a vector's components."""

    @F.arrow_udf("binary")
    def signs(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in vectors:
            found = [None if v is None else np.packbits(np.array([(x or 0) > 0 for x in v], bool)).tobytes() for v in batch.to_pylist()]
            yield pa.array([x and x + b"\0" * (len(x) % 2) for x in found], pa.binary())

    return signs(vector)


def search(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ids and distances of its k nearest codes; rows are codes as 16-bit segments."""
    orders = [np.argsort(codes[:, s], kind="stable") for s in range(codes.shape[1])]
    starts = [np.searchsorted(codes[o, s], np.arange((1 << SEGMENT) + 1)) for s, o in enumerate(orders)]
    results = []
    for query in queries:
        seen, distance = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius, flips in enumerate(FLIPS):
            new = [seen]
            for s, value in enumerate(query):
                at = int(value) ^ flips
                low, size = starts[s][at], starts[s][at + 1] - starts[s][at]
                low, size = low[size > 0], size[size > 0]
                new.append(orders[s][np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())])
            seen = np.unique(np.concatenate(new))
            distance = np.bitwise_count(codes[seen] ^ query).sum(1).astype(np.int64)
            if len(seen) == len(codes) or len(seen) >= k and np.partition(distance, k - 1)[k - 1] < codes.shape[1] * (radius + 1):
                break
        best = np.lexsort((ids[seen], distance))[:k]
        results.append((ids[seen][best], distance[best]))
    return results


def nearest(queries: DataFrame, rows: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest of ``rows`` for each of ``queries``; both have an ``id`` and a ``code``."""
    spark = rows.sparkSession
    rows, queries = rows.where("code is not null and id is not null"), queries.where("code is not null and id is not null")
    lowest = Window.partitionBy("code").orderBy("id")
    index = rows.withColumn("n", F.row_number().over(lowest)).where(F.col("n") <= k).drop("n")
    asked = queries.select("code").distinct()
    shards = max(spark.sparkContext.defaultParallelism, rows.count() // SHARD_CODES + 1)
    parts = asked.count() // BLOCK_QUERIES + 1
    every = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    index = index.select("*", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), every("part", parts))
    asked = asked.select("*", F.pmod(F.xxhash64("code"), F.lit(parts)).cast("int").alias("part"), every("shard", shards))

    def look(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"code": [], "neighbour": [], "distance": []})
        segments = lambda codes: np.frombuffer(b"".join(codes), np.uint16).reshape(len(codes), -1)
        found = search(segments(rows["code"]), rows["id"].to_numpy(), segments(queries["code"]), k)
        sizes = [len(ids) for ids, _ in found]
        ids, distances = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({"code": np.repeat(queries["code"].to_numpy(), sizes), "neighbour": ids, "distance": distances})

    found = asked.groupBy("shard", "part").cogroup(index.groupBy("shard", "part")).applyInPandas(
        look, "code binary, neighbour long, distance int"
    )
    best = Window.partitionBy("code").orderBy("distance", "neighbour")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return queries.select(F.col("id").alias("query"), "code").join(found, "code").drop("code")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 50, among all of them."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    rows = vectors.select(F.col("vec_id").alias("id"), code("embedding").alias("code"))
    return nearest(rows.where(F.col("id") % QUERY_STEP == 0), rows)
