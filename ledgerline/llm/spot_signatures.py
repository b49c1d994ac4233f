"""Document fingerprints from spot signatures.

A signature is a common word together with the up to three content words that follow it before the next
common word. Common words stand all over running prose and hardly ever in menus, tables and other
boilerplate, so the set of signatures tells texts apart by their prose. A text without any signature, such as
an empty one, has a single signature made of the whole text; equal texts therefore always have equal
fingerprints. A null text is empty.

Two sets are compared by their Jaccard similarity. It cannot exceed the ratio of the smaller to the larger
set, so sets can be dealt into bands by length: those whose bands differ by more than one have a similarity under
``LEAST``, and a search for similar texts need not compare them. A pair that is compared gets its exact similarity.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import documents

#: Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es las lo los no para por se una y"
).split()
CHAIN = 3
LEAST = 0.05

_word = r"[\p{L}\p{N}]"
_common = "(?:" + "|".join(COMMON_WORDS) + f")(?!{_word})"
SIGNATURE = rf"(?<!{_word}){_common}(?:[^\p{{L}}\p{{N}}]++(?!{_common}){_word}++){{1,{CHAIN}}}"


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text as 32-bit checksums."""
    spots = F.regexp_extract_all(F.lower(text), F.lit(SIGNATURE), F.lit(0))
    spots = F.when(F.size(spots) > 0, spots).otherwise(F.array(text))
    plain = lambda spot: F.crc32(F.regexp_replace(spot, r"[^\p{L}\p{N}]+", " "))
    return F.array_sort(F.array_distinct(F.transform(spots, plain)))


def length_band(found: Column) -> Column:
    """Sets whose bands differ by more than one have a similarity under ``LEAST``."""
    return F.floor(F.log(F.size(found)) / math.log(1 / LEAST))


def likeness(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two signature sets."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def fingerprint(found: Column) -> Column:
    return F.concat_ws(" ", F.transform(found, lambda x: F.lower(F.hex(x))))


def with_following(docs: DataFrame, columns: list[str], derived: dict[str, Column]) -> DataFrame:
    """Add a struct ``following`` with ``columns`` of the next row by falling ``doc_id``; the last row gets the first.

    Rows are dealt into ranges of ids, and every range is put in order by a task of its own. Only the first
    row of each range is then needed for the last row of the range before it. ``derived`` columns are added to
    the rows that are used, and can be among ``columns``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", shares).alias("b")).first()["b"] or []
    below = F.filter(F.lit(sorted(set(bounds))), lambda b: b < F.col("doc_id")) if bounds else F.array()
    ranged = docs.withColumn("range", F.size(below))
    falling = Window.partitionBy("range").orderBy(F.desc("doc_id"))
    ordered = ranged.withColumns(derived).withColumn("following", F.lead(F.struct(*columns)).over(falling))
    heads = ranged.groupBy("range").agg(F.max("doc_id").alias("doc_id")).collect()
    heads = sorted((row["range"], row["doc_id"]) for row in heads)
    after = [(part, heads[i - 1][1]) for i, (part, _) in enumerate(heads)]
    after = docs.sparkSession.createDataFrame(after, "range int, doc_id long")
    after = docs.join(F.broadcast(after), "doc_id").withColumns(derived).groupBy("range").agg(F.first(F.struct(*columns)).alias("head"))
    return ordered.join(after, "range", "left").withColumn("following", F.coalesce("following", "head")).drop("head", "range")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the text with its second half replaced by the start of the next document."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_following(docs, ["text", "found"], {"found": signatures(F.col("text"))}).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left("following.text", half))
    docs = docs.select("doc_id", "n_chars", "found", F.col("following.found").alias("next_found"), edited.alias("edited"))
    docs = docs.withColumn("edited_found", signatures(F.col("edited")))
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("found")).alias("fingerprint"),
        fingerprint(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"), length_band(F.col("found")).alias("length_band"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return fingerprint_edits(documents(spark, data_dir))
