"""ledgerline: daily order-feed processing on Spark.

Landed order files are typed, validated, quarantined, deduplicated, loaded into
a warehouse sales table and rolled up into checked sales marts. Every step is a
DataFrame transformation, so a single day, a multi-day backfill and a
file-triggered stream run the same code.

Layout:

* ``functions``  -- column expressions (cell typing, time parsing, money, store hashing)
* ``operators``  -- DataFrame -> DataFrame steps (validation, dedup, audit, sales, marts, checks)
* ``sources``    -- readers and writers (given tables, dated CSV, date partitions, warehouse tables, JDBC)
* ``plans``      -- composed jobs and reports that take ``(spark, data_dir)``
* ``streaming``  -- Structured Streaming versions of the feed jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
