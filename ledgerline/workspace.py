"""Where jobs put the files they write for themselves.

Jobs that write outputs or cut lineage use a folder under the session's
checkpoint directory (``spark.checkpoint.dir``), or, when it has none, under its
warehouse directory. On a cluster both are shared storage that every executor
can reach.
"""

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when needed."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerline/{purpose}-{uuid.uuid4().hex}"
