"""Clusters vectors around centroids, with a heap of bounds for each cluster.

Each vector has a gap: how much nearer its own centroid is than any other. When centroids move, the gap can shrink
by no more than the drift of its own centroid and the largest drift of the others together. So a cluster adds up
this drift, and its heap holds each member's gap plus the drift so far at the time it was measured. Only members
whose value is used up can have changed their cluster. They come off the front of the heap and are compared
with all centroids again; no other vector is looked at.

Vectors become whole numbers, and all sums, means and distances are exact. Spark holds them in blocks, one row
each, with the heaps of the block and the sums of its clusters. A round reads the blocks once and writes them
again. The driver only sees the centroids.

Rows whose vector is null, of another length, or has a null or non-finite component are left out. Repeated rows
count as often as they stand there, and ties go to the centroid with the smaller number. With fewer vectors than
centroids, there are as many centroids as vectors; with none, the result is empty. Squared
distances of more than 63 bits fail the job. Other columns are ignored.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

CLUSTERS = 16
ROUNDS = 3
WIDTH = 64
SCALE = 64
#: Vectors in a block.
BLOCK = 4096
#: Bounds are rounded numbers. A gap must be larger than this share of the values it comes from.
MARGIN = 1e-9

#: A block: ids and vectors, the heaps one after the other, and ``totals`` with the size and then the sum of each cluster.
BLOCKS = "ids binary, vectors binary, kind string, members binary, gaps binary, totals array<long>"


def exact(vectors: np.ndarray) -> np.ndarray:
    """The same whole numbers in a type whose products and sums are exact: doubles, or Python integers for large ones."""
    largest = max(abs(int(vectors.min())), abs(int(vectors.max()))) if vectors.size else 0
    return vectors.astype(np.float64 if 4 * vectors.shape[-1] * largest**2 < 1 << 53 else object)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    both = exact(np.concatenate([vectors.astype(np.int64), centroids]))
    x, c = both[: len(vectors)], both[len(vectors) :]
    return (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)


class Heap:
    """Members of a cluster by rising value. An ascending array is a heap from which many come off at once."""

    def __init__(self, values: np.ndarray, members: np.ndarray):
        self.values, self.members = values, members

    def pop(self, most: float) -> np.ndarray:
        """Take off all members with a value up to ``most``."""
        end = np.searchsorted(self.values, most, "right")
        popped, self.members, self.values = self.members[:end], self.members[end:], self.values[end:]
        return popped

    def push(self, values: np.ndarray, members: np.ndarray) -> None:
        order = np.argsort(values, kind="stable")
        at = np.searchsorted(self.values, values[order])
        self.values, self.members = np.insert(self.values, at, values[order]), np.insert(self.members, at, members[order])


class Block:
    """Some of the vectors with their heaps, and the size and sum of each cluster."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, heaps: list[Heap], totals: np.ndarray):
        self.ids, self.vectors, self.heaps, self.totals = ids, vectors, heaps, totals

    @staticmethod
    def first(ids: np.ndarray, vectors: np.ndarray, centroids: np.ndarray) -> "Block":
        """A new block with every vector at its nearest centroid."""
        heaps = [Heap(np.zeros(0), np.zeros(0, np.int32)) for _ in centroids]
        block = Block(ids, vectors, heaps, np.zeros((len(centroids), 1 + vectors.shape[1]), np.int64))
        members = np.arange(len(vectors), dtype=np.int32)
        block.place(members, np.full(len(members), -1), centroids, np.zeros(len(centroids)))
        return block

    def follow(self, centroids: np.ndarray, drift: np.ndarray) -> int:
        """Take up the centroids' new places; returns how many vectors had to be compared again."""
        popped = [heap.pop(spent) for heap, spent in zip(self.heaps, drift, strict=True)]
        members = np.concatenate(popped)
        self.place(members, np.repeat(np.arange(len(popped)), [len(x) for x in popped]), centroids, drift)
        return len(members)

    def place(self, members: np.ndarray, before: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> None:
        """Compare members with all centroids and push each on the heap of its nearest one."""
        if not len(members):
            return
        squares = squared_distances(self.vectors[members], centroids)
        nearest = squares.argmin(1)
        far = np.sqrt(squares.astype(np.float64))
        near = far[np.arange(len(far)), nearest]
        far[np.arange(len(far)), nearest] = np.inf
        other = far.min(1)
        values = other - near - MARGIN * (1 + near) + drift[nearest]
        for cluster, heap in enumerate(self.heaps):
            here = nearest == cluster
            heap.push(values[here], members[here])
            self.add(cluster, members[here & (before != cluster)], 1)
            self.add(cluster, members[~here & (before == cluster)], -1)

    def add(self, cluster: int, members: np.ndarray, sign: int) -> None:
        if len(members):
            self.totals[cluster, 0] += sign * len(members)
            self.totals[cluster, 1:] += sign * exact(self.vectors[members]).sum(0).astype(np.int64)

    def row(self) -> dict:
        join = lambda name: np.concatenate([getattr(heap, name) for heap in self.heaps]).tobytes()
        return {
            "ids": self.ids.tobytes(), "vectors": self.vectors.tobytes(), "kind": self.vectors.dtype.name,
            "members": join("members"), "gaps": join("values"), "totals": self.totals.ravel().tolist(),
        }

    @staticmethod
    def of_row(row: dict, clusters: int) -> "Block":
        ids, totals = np.frombuffer(row["ids"], np.int64), np.array(row["totals"], np.int64).reshape(clusters, -1)
        ends = np.cumsum(totals[:, 0])[:-1]
        values, members = np.split(np.frombuffer(row["gaps"]), ends), np.split(np.frombuffer(row["members"], np.int32), ends)
        vectors = np.frombuffer(row["vectors"], row["kind"]).reshape(len(ids), -1)
        return Block(ids, vectors, list(map(Heap, values, members)), totals)

    def distances(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cluster of each vector and its exact squared distance to the centroid."""
        cluster = np.zeros(len(self.ids), np.int32)
        for number, heap in enumerate(self.heaps):
            cluster[heap.members] = number
        apart = exact(self.vectors.astype(np.int64) - centroids[cluster])
        return cluster, (apart * apart).sum(1)


def whole_numbers(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """floor(scale * x) of every component, in the narrowest integer type that holds them all."""
    numbers = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, width)
    if np.abs(numbers).max(initial=0) >= 1 << 62:
        raise ValueError("a vector has components of more than 62 bits")
    kinds = (np.int8, np.int16, np.int32, np.int64)
    return numbers.astype(next(k for k in kinds if -np.iinfo(k).max <= numbers.min(initial=0) and numbers.max(initial=0) <= np.iinfo(k).max))


def moved(centroids: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """The floored mean of each cluster; an empty cluster keeps its centroid."""
    sums = blocks.select(F.posexplode("totals")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
    totals = {row["pos"]: int(row["sum"]) for row in sums.collect()}  # one row for each component of a centroid
    count, width = len(centroids), 1 + centroids.shape[1]
    table = [[totals[c * width + i] for i in range(width)] for c in range(count)]
    means = [[x // row[0] for x in row[1:]] if row[0] else old.tolist() for row, old in zip(table, centroids, strict=True)]
    return np.array(means, np.int64)


def drifted(drift: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Add to each cluster's drift what its own centroid and the fastest of the others moved."""
    apart = exact(after - before)
    steps = np.sqrt((apart * apart).sum(1).astype(np.float64))
    fastest = [np.delete(steps, c).max(initial=0) for c in range(len(steps))]
    return drift + (steps + fastest) * (1 + MARGIN)


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, scale: float = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Cluster the rows of ``vectors``, which has a long ``id`` and a ``vector``.

    The first centroids are the vectors with the smallest hashes of their ids. Returns ``id``, ``cluster`` and the
    squared ``distance`` of every vector after the last round, and the centroids.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = vectors.select("id", "vector").where((F.size("vector") == width) & finite)
    first = kept.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256), "vector").limit(clusters).toArrow()
    if not first.num_rows:
        return spark.createDataFrame([], "id long, cluster int, distance long"), np.zeros((0, width), np.int64)
    start = whole_numbers(first["vector"].combine_chunks(), width, scale).astype(np.int64)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                part = batch.slice(i, BLOCK)
                block = Block.first(part["id"].to_numpy(), whole_numbers(part["vector"], width, scale), start)
                yield pa.RecordBatch.from_pylist([block.row()])

    def followed(centroids: np.ndarray, drift: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block.of_row(batch.slice(i, 1).to_pylist()[0], len(centroids))
                block.follow(centroids, drift)
                yield block

    def next_round(centroids: np.ndarray, drift: np.ndarray) -> Callable:
        return lambda batches: (pa.RecordBatch.from_pylist([block.row()]) for block in followed(centroids, drift, batches))

    def result(centroids: np.ndarray, drift: np.ndarray) -> Callable:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in followed(centroids, drift, batches):
                number, distance = block.distances(centroids)
                columns = [pa.array(block.ids), pa.array(number), pa.array(distance.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

        return rows

    centroids, drift = start, np.zeros(len(start))
    blocks = stored(kept.mapInArrow(begin, BLOCKS), "vector-blocks")
    for done in range(1, rounds + 1):
        before, centroids = centroids, moved(centroids, blocks)
        drift = drifted(drift, before, centroids)
        if done < rounds:
            blocks = stored(blocks.mapInArrow(next_round(centroids, drift), BLOCKS), "vector-blocks")
    return stored(blocks.mapInArrow(result(centroids, drift), "id long, cluster int, distance long"), "clustered"), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of each cluster and of all."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    found, centroids = cluster(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()  # one row for each cluster
    digest = lambda row: hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest()
    total = sum(row["inertia"] for row in inertia)
    about = [(row["cluster"], row["inertia"], total, digest(centroids[row["cluster"]])) for row in inertia]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
