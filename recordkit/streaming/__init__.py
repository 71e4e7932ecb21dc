"""Structured Streaming jobs: complaint ingest, dedupe and yearly counts, user submissions, index releases.

Every job reads a landing folder of Parquet files as a file stream (files are taken oldest first),
keeps its progress in a checkpoint folder on shared storage and writes with exactly-once
semantics: either Spark's file sink (whose commit log hides files of unfinished batches) or a
``foreachBatch`` writer that replaces a versioned table with a result that is the same when a batch
is replayed after a restart. Nothing is deleted or overwritten in place. Run them with
``available_now=True`` for a catch-up run that stops when the landing folder is drained, or without
it for a continuous query.
"""
