"""The weather jobs on Structured Streaming.

Jobs are chains of checkpointed queries linked by Parquet folders, each
stage exactly-once on its own: file sinks commit through the checkpoint, and
``foreachBatch`` stages overwrite one folder per batch id or merge
idempotently, so a batch replayed after a restart changes nothing.
"""
