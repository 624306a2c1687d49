"""Structured Streaming jobs: continuous loads, incremental transforms and running state.

Every job reads a file stream (the raw zone or a stage folder), keeps its
progress in a checkpoint folder and can be run continuously or with
``availableNow`` triggers as scheduled runs.  Writes happen in
``foreachBatch`` keyed by the batch id, so a batch replayed after a stop
rewrites the same output instead of adding to it.
"""
