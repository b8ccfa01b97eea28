"""Structured Streaming versions of the reports.

Every stream keeps its progress in a checkpoint folder and writes its output
so that a restarted query neither loses nor repeats rows: stateful
aggregations keep their running values in Spark's state store, and each
micro-batch writes into its own ``batch_id`` folder once, so a batch replayed
after a failure finds its committed output and skips it. Nothing is deleted.
"""
