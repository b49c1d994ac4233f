"""Small helpers that the text operators share."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import workspace

#: Bytes of text that a task looks at together; it bounds a task's memory, not what is read.
BLOCK_BYTES = 2_000_000


def remainder(doc_id: str, parts: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back, which cuts its lineage."""
    path = workspace.fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts and 0/1 labels of up to ``most`` labelled documents, chosen by a hash of the id.

    ``most`` bounds what a classifier is fitted on and the ids that are broadcast. Labels other than
    0 and 1 are left out.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; a null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def blocks(sizes: Iterable[int], most: int = BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive slices of items whose sizes add up to about ``most``."""
    start, total, end = 0, 0, 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= most:
            yield slice(start, end)
            start, total = end, 0
    if start < end:
        yield slice(start, end)


class WordMemo(dict):
    """Numbers the distinct words a task meets, so that each word's values are computed once.

    ``compute`` takes a list of new words and returns one row of values for each. The memo starts
    again once it holds ``most`` words, which bounds its memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], most: int = 400_000):
        super().__init__()
        self.compute, self.most, self.new = compute, most, []
        self.values: np.ndarray | None = None

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        self.new.append(word)
        return code

    def codes(self, docs: Iterable[list[bytes]]) -> list[np.ndarray]:
        """For each document, the rows of ``values`` that belong to its words."""
        if len(self) > self.most:
            self.clear()
            self.values = None
        found = [np.fromiter(map(self.__getitem__, words), np.int32, len(words)) for words in docs]
        if self.new or self.values is None:
            rows = self.compute(self.new)
            self.values = rows if self.values is None else np.concatenate([self.values, rows])
            self.new = []
        return found


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of rows; a run of length 0 gives 0."""
    total = np.zeros((len(lengths), *values.shape[1:]), np.float64)
    full = lengths > 0
    if full.any():
        starts = (np.cumsum(lengths) - lengths)[full]
        total[full] = np.add.reduceat(values, starts, axis=0, dtype=np.float64)
    return total


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
