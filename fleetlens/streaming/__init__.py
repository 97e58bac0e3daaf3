"""Structured Streaming jobs: ingest, node status, feed routing and window aggregates.

Each job reads a stored table as a file stream, keeps its progress in a
checkpoint under ``spark.checkpoint.dir`` and writes through ``foreachBatch``
sinks that are safe to run again: a micro-batch replayed after a restart
either finds its rows already stored or overwrites only its own batch
partition.
"""
