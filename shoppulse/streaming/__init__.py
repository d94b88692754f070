"""Structured Streaming jobs built from the batch operators.

Every job writes through ``foreachBatch`` into per-epoch folders (see
:mod:`shoppulse.sinks.batch_tables`), so a micro-batch replayed after a crash
rewrites the same folder and changes nothing; the checkpoint makes a restarted
query resume after the last committed micro-batch.
"""
