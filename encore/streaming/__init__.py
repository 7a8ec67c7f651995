"""Incremental loads over a landing folder of activity-log files.

Each job is a Structured Streaming query over the file source with a
checkpoint, so a restart resumes after the last committed batch and never
reads a file twice.  Batches are handled with ``foreachBatch``; every output
of a batch is written to a folder named by the batch id with overwrite, so a
batch replayed after a failure replaces its own output and changes nothing
else.  Merged tables are written as a new version per batch, never over the
version they were read from.
"""
