"""Spark runtime utilities: sessions, shared storage, intermediate results and logging."""
