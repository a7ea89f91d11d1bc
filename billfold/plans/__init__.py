"""Whole jobs over a folder of tables.

Every job is a function ``job(spark, tables_dir, **parameters) -> DataFrame``
that reads the tables it needs from ``tables_dir`` (one Parquet dataset per
table), runs on the cluster and returns its result.  Jobs that must leave
durable output (topic records, quarantines, outboxes, the merged ledger,
cursor appends) write it to a fresh folder in the session's checkpoint
directory, or to ``out_dir`` when given.
"""
