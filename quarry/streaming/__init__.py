"""Continuous jobs on Structured Streaming.

Each job reads a table as a file stream and handles micro-batches with
``foreachBatch``. Every output is a ``CommittedTable``: a batch's rows are
committed once under its batch id, so a restart from the checkpoint neither
loses nor repeats rows. Results are read back as ordinary DataFrames.
"""
