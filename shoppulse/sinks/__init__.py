"""Replay-safe writers: per-batch folders, folded snapshots, topic outputs and archives."""
