"""Readers for the raw tables and topic-like streams, always with fixed schemas."""
