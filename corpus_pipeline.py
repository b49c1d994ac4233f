"""Prepares a document table for language-model training, from raw documents to packed token sequences.

Every stage takes (spark, documents, data folder), works on all documents that the stage before it kept, and
returns a table that is written as Parquet before the next one reads it. The stages

1. drop toxic documents,
2. drop documents of poor quality,
3. keep one document of each group of near copies,
4. take personal data out of the texts,
5. pack what is left into token sequences.

The first four keep all columns of the documents. Classifiers learn from the ``labels`` table in the data
folder; without labels nothing is dropped. Documents without text pass the first stage and are judged by
their structure in the second.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import workspace
from ledgerline.llm import near_copies, packing, personal_data, quality, toxicity
from ledgerline.llm.common import documents, labelled_sample, labels, remainder

#: A document is dropped under this quality.
GOOD_FROM = 0.5
#: Python workers serve all stages, so packing remembers fewer words here than on its own.
PACKING_WORDS = 250_000


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    learnable = labels(spark, data_dir).where(remainder("doc_id", 4) != 2)
    model = toxicity.train(labelled_sample(docs, learnable, "toxic", toxicity.MOST_LABELLED))
    return docs.where(toxicity.score(model, "text") < toxicity.THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    learnable = labels(spark, data_dir).where(remainder("doc_id", 3) != 1)
    model = quality.train(labelled_sample(docs, learnable, "quality", quality.MOST_LABELLED))
    return docs.where(quality.score(model, "text") >= GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group, once. A document without an id has no group."""
    others = near_copies.link(docs).where("doc_id <> class_id").select("doc_id", F.col("text_key").alias("_text")).distinct()
    kept = docs.withColumn("_text", F.xxhash64("text")).join(others, ["doc_id", "_text"], "left_anti")
    repeats = Window.partitionBy("doc_id", "_text").orderBy("doc_id")
    return kept.withColumn("_repeat", F.row_number().over(repeats)).where("_repeat = 1").select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    clean = personal_data.sanitise(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs, packing.vocabulary(), most_words=PACKING_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the result is the packed pieces."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        path = workspace.fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
