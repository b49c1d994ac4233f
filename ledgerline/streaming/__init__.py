"""Structured Streaming versions of the order jobs.

Sources are files landing in folders: order CSVs under ``date=YYYY-MM-DD``
folders and Parquet batches of warehouse sales or file landings. Every query
keeps its progress in a checkpoint folder, so a stop and restart resumes
without losing or repeating work.

Two patterns are used:

* Built-in stateful operators (grouped aggregation, ``dropDuplicates``) where
  the result per key can be kept incrementally; the state lives in Spark's
  state store, partitioned by key.
* ``foreachBatch`` with recomputation of touched keys, where a result depends
  on all rows of a date (gates, stable dedup, exact distinct counts): every
  micro-batch is first stored under its batch id (a retried batch overwrites
  its own folder), then only the dates it touched are recomputed from the
  stored rows and their output partitions replaced.
"""
