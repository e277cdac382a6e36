"""Structured Streaming jobs: continuous ingest, running counts and late-data handling.

Every job keeps its progress in a checkpoint folder and writes its output so that a
restart from the checkpoint neither loses nor repeats rows: file sinks commit through
their own log, and ``foreachBatch`` writers overwrite a folder named after the batch id,
so a batch replayed after a failure replaces its own earlier, partial output.
"""
