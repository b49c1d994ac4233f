"""A sales table that keeps every load as a complete version.

Rows lie in folders by load, run date and order date, and a folder is never changed after its load. A version is one
small file that lists the folders it consists of. A load first writes its own folders, which no reader knows yet, and
then publishes the next version by moving that file into place. So a reader sees the old version or the new one, a
load that stops midway changes nothing, and earlier versions stay readable.

The newest version is the current one. Restoring an earlier version publishes its list again under a new number.
Loads of one table run one after the other; if two race for a number, the later one fails and can be run again.
"""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import SALES_COLUMNS, SALES_SCHEMA
from ledgerline.sources import lake
from ledgerline.sources.warehouse import EVENT_DATE, RUN_DATE, with_bookkeeping

LOAD = "load"
FOLDER_KEYS = [LOAD, RUN_DATE, EVENT_DATE]
STORED_SCHEMA = T.StructType(
    [*SALES_SCHEMA.fields, T.StructField(LOAD, T.StringType()), *(T.StructField(c, T.DateType()) for c in (RUN_DATE, EVENT_DATE))]
)
VERSION_SCHEMA = (
    f"version int, {RUN_DATE} date, {LOAD} string, "
    f"folders array<struct<{LOAD}: string, {RUN_DATE}: date, {EVENT_DATE}: date>>"
)


def _folder_path(folder: dict) -> str:
    return "/".join(f"{key}={folder[key] or '__HIVE_DEFAULT_PARTITION__'}" for key in FOLDER_KEYS)


@dataclass(frozen=True)
class VersionedSales:
    spark: SparkSession
    root: str

    def _hadoop(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs, jvm.org.apache.hadoop.fs.Path(path), self.spark.sparkContext._jsc.hadoopConfiguration()

    def _file(self, version: int) -> str:
        return f"{self.root}/versions/{version:08d}.json"

    def latest(self) -> int | None:
        """The number of the current version; ``None`` before the first load."""
        _, folder, conf = self._hadoop(f"{self.root}/versions")
        files = folder.getFileSystem(conf)
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        return max((int(name[:8]) for name in names if name.endswith(".json") and name[0] != "_"), default=None)

    def about(self, version: int) -> dict:
        """What a version consists of."""
        _, path, conf = self._hadoop(self._file(version))
        stream = path.getFileSystem(conf).open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _publish(self, version: int, run_date, load: str | None, folders: list[dict]) -> int:
        """Make a version visible in one step; fails if its number is taken."""
        fs, target, conf = self._hadoop(self._file(version))
        written = fs.Path(f"{self.root}/versions/_{uuid.uuid4().hex}")
        row = {"version": version, RUN_DATE: None if run_date is None else str(run_date), LOAD: load, "folders": folders}
        stream = target.getFileSystem(conf).create(written)
        stream.write(bytearray(json.dumps(row), "utf-8"))
        stream.close()
        replace_nothing = self.spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
        fs.FileContext.getFileContext(target.toUri(), conf).rename(written, target, replace_nothing)
        return version

    def _write(self, rows: DataFrame) -> tuple[str, list[dict]]:
        """Store the rows of a load; returns its id and folders."""
        load = uuid.uuid4().hex
        path = f"{self.root}/data/{LOAD}={load}"
        rows.hint("rebalance", RUN_DATE, EVENT_DATE).write.partitionBy(RUN_DATE, EVENT_DATE).parquet(path)
        stored = self._read_folders([{LOAD: load}]).select(RUN_DATE, EVENT_DATE).distinct().collect()
        text = lambda day: None if day is None else str(day)
        return load, [{LOAD: load, RUN_DATE: text(row[0]), EVENT_DATE: text(row[1])} for row in stored]

    def _read_folders(self, folders: list[dict]) -> DataFrame:
        data = f"{self.root}/data"
        paths = [f"{data}/" + (_folder_path(folder) if len(folder) > 1 else f"{LOAD}={folder[LOAD]}") for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).option("basePath", data).parquet(*paths)

    def start(self, rows: DataFrame) -> int:
        """Publish the first version with the given sales rows."""
        load, folders = self._write(with_bookkeeping(rows))
        return self._publish(0, None, load, folders)

    def replace_dates(self, batch: DataFrame, days: list) -> int:
        """Load several days in ascending order, each as a version of its own; returns the current version.

        ``batch`` has sales rows with the ``run_date`` of their load, and is written in one job. The load of a day
        removes all rows whose order time falls on it and all that an earlier load of the day added.
        """
        load, added = self._write(with_bookkeeping(batch, F.col(RUN_DATE)))
        version = self.latest()
        folders = self.about(version)["folders"]
        for day in sorted(map(str, days)):
            kept = [folder for folder in folders if day not in (folder[EVENT_DATE], folder[RUN_DATE])]
            folders = kept + [folder for folder in added if folder[RUN_DATE] == day]
            version = self._publish(version + 1, day, load, folders)
        return version

    def restore(self, version: int) -> int:
        """Make an earlier version the current one; returns its new number."""
        return self._publish(self.latest() + 1, None, None, self.about(version)["folders"])

    def read(self, version: int | None = None) -> DataFrame:
        """The sales rows of a version, by default of the current one. Later loads do not change the result."""
        version = self.latest() if version is None else version
        return self._read_folders(self.about(version)["folders"]).select(*SALES_COLUMNS)

    def history(self) -> DataFrame:
        """Every version with its folders, one row for each folder."""
        listed = self.spark.read.schema(VERSION_SCHEMA).json(f"{self.root}/versions/*.json")
        return listed.select("version", F.col(RUN_DATE).alias("loaded_date"), F.explode_outer("folders").alias("folder"))

    def stored(self) -> DataFrame:
        """All rows of all loads with the keys of their folders."""
        return lake.read_dates(self.spark, f"{self.root}/data", STORED_SCHEMA)
