"""billfold: a Spark engine that turns bank alert mail and hand-entered records
into a categorised, keyed transaction ledger.

Layout:

* ``functions`` -- Column expressions (UUIDv5 ids, MIME decoding, dates, text).
* ``sources``   -- readers and writers: tables, the transaction topic, push
  notifications, outboxes.
* ``operators`` -- DataFrame -> DataFrame transforms: message extraction,
  mailbox scans and cursors, keyed ledger merges, review forms, the classifier.
* ``plans``     -- whole jobs over a folder of tables, one per supported query.
* ``streaming`` -- Structured Streaming versions of the ingest, classify, ledger
  and feedback jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
