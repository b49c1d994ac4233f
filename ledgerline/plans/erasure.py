"""Erases customers' email addresses from all that is stored of the order feed.

Landed CSV files, clean partitions and quarantine partitions are searched for the addresses, whatever their letter case
and the white space around them. Only files that hold one are written again, each by one task, and every new file takes
the place of the old one in a single rename. All others keep their content and time. A run that stops midway leaves
whole files, and the next run erases what is left.

The new address is valid where the old one was, so cleaning the files again judges every row as before.
"""

from dataclasses import dataclass, field
from hashlib import sha1
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.feed import customer_key
from ledgerline.operators.quality import DataTestFailure
from ledgerline.operators.validate import EMAIL_PATTERN
from ledgerline.plans.daily import OrderLake
from ledgerline.schemas import ORDER_TEXT_SCHEMA, QUARANTINE_SCHEMA, TYPED_ORDER_SCHEMA
from ledgerline.sources import lake
from ledgerline.sources.order_csv import CSV_OPTIONS
from ledgerline.workspace import fresh_folder

ERASED_ADDRESS = "erased@example.invalid"
ERASED_INVALID = "erased"

REPORT_SCHEMA = "date date, landed_rows long, clean_rows long, quarantine_rows long"


@dataclass(frozen=True)
class DatedFiles:
    """Stored rows under one folder per date."""

    root: str
    schema: T.StructType
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, paths: list[str] | None = None) -> DataFrame:
        """Rows of all files, or of some, with the path of each row's file."""
        if not lake.path_exists(spark, self.root):
            return spark.createDataFrame([], self.schema).withColumn("path", F.lit(None).cast("string"))
        reader = spark.read.format(self.format).schema(self.schema).options(**self.options).option("basePath", self.root)
        return reader.load([*map(unquote, paths)] if paths else self.root).select("*", F.col("_metadata.file_path").alias("path"))


def order_stores(landed_root: str, lake_paths: OrderLake) -> dict[str, DatedFiles]:
    """Everything that is stored of the feed, by the name of its count in the report."""
    landed = T.StructType([*ORDER_TEXT_SCHEMA.fields, T.StructField("date", T.DateType(), True)])
    return {
        "landed_rows": DatedFiles(landed_root, landed, "csv", CSV_OPTIONS),
        "clean_rows": DatedFiles(lake_paths.clean_root, TYPED_ORDER_SCHEMA),
        "quarantine_rows": DatedFiles(lake_paths.quarantine_root, QUARANTINE_SCHEMA),
    }


def erased(email: Column) -> Column:
    return F.when(email.rlike(EMAIL_PATTERN), ERASED_ADDRESS).otherwise(ERASED_INVALID)


def replace_file(spark: SparkSession, new: str, old: str) -> None:
    """Put a new file in the place of an old one, in one step."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    target = hadoop.Path(old)
    context = hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(hadoop.Path(new), target, how)


def rewrite_files(spark: SparkSession, store: DatedFiles, paths: list[str], hit: Column) -> None:
    """Write the given files again with their hit addresses erased; paths are encoded as in a URI."""
    staging = fresh_folder(spark, "erased")
    email = F.col("customer_email")
    rows = store.read(spark, paths).withColumn("customer_email", F.when(hit, erased(email)).otherwise(email))
    # One task has all rows of a file, so each folder gets one file.
    named = rows.withColumn("file", F.sha1("path")).drop("path", "date").repartition("file")
    named.write.format(store.format).options(**store.options).partitionBy("file").save(staging)
    written = spark.read.format("binaryFile").load(f"{staging}/file=*").select("path").collect()  # one row per rewritten file
    new = {row["path"].split("/file=")[1].split("/")[0]: row["path"] for row in written}
    for path in paths:
        replace_file(spark, new[sha1(path.encode()).hexdigest()], unquote(path))


def erase_customers(spark: SparkSession, addresses: list[str], landed_root: str, lake_paths: OrderLake) -> DataFrame:
    """Erase the addresses everywhere; per folder date, the rows that held one in each store.

    Landed files are plain CSV. Raises when an address is still stored at the end, as when a file with one lands
    during the run.
    """
    wanted = [address.strip().lower() for address in addresses]
    hit = F.coalesce(customer_key(F.col("customer_email")).isin(wanted), F.lit(False))
    stores, found = order_stores(landed_root, lake_paths), {}
    for name, store in stores.items():
        # One row per file with an address, which is what has to be written again.
        files = store.read(spark).where(hit).groupBy("path", "date").count().collect()
        for row in files:
            counts = found.setdefault(row["date"], dict.fromkeys(stores, 0))
            counts[name] += row["count"]
        if files:
            rewrite_files(spark, store, [row["path"] for row in files], hit)
    left = [name for name, store in stores.items() if found and not store.read(spark).where(hit).isEmpty()]
    if left:
        raise DataTestFailure(f"addresses are still stored: {', '.join(left)}")
    return spark.createDataFrame([(date, *counts.values()) for date, counts in sorted(found.items())], REPORT_SCHEMA)
