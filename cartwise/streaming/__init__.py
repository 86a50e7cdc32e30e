"""Structured Streaming jobs over arriving purchase lines, requests and uploads.

Every job reads a landing folder as a file stream (files are taken in arrival
order), processes each micro-batch with ``foreachBatch`` and commits through
the query's checkpoint.  Outputs are idempotent per micro-batch: appended rows
go to a folder named after the batch id (rewritten, never duplicated, when a
batch is replayed after a failure).  Running totals live in Spark's streaming state; the
changed rows of each batch are merged into keyed result tables, which
``sinks.read_newest`` reads.  Jobs run with ``availableNow`` triggers: each run
drains what has arrived and stops, and the next run resumes from the checkpoint.
"""
