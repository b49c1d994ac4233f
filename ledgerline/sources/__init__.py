"""Readers and writers: the given Parquet tables, dated order CSV folders,
date-partitioned Parquet outputs, warehouse tables and JDBC."""
