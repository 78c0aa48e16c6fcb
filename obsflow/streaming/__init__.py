"""Structured Streaming over the append-only raw table: change capture with a
checkpoint, merged batch by batch into harmonized."""
