"""Incremental jobs over files arriving in a landing folder (Structured Streaming).

Session aggregates are kept as per-batch partial sums written by
``foreachBatch`` into one folder per batch id: a batch that is replayed after
a restart overwrites its own folder, so every batch counts exactly once, and
the current result is the sum over batch folders. This keeps no per-user
state in the state store, whose size would grow with the number of users.

Sign-up counts per day use Spark's own stateful aggregation (few keys), with
no watermark, so rows arriving years late still update their day.
"""
