"""Structured Streaming versions of the ingest, tracking and drift jobs.

Every stream writes through ``foreachBatch`` into datasets keyed by the
micro-batch id (replaced, never appended, when a batch is replayed) and keeps
its source progress in a checkpoint folder, so stopping and restarting at any
point neither loses nor repeats a row. Work that needs a whole load day runs
when the day is complete (a later day has arrived, or the stream has ended),
using the same functions as the batch jobs.
"""
