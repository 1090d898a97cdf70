"""Streaming preprocessing, scoring and monitoring, built on the same operators as the batch jobs.

Each `start_*` function takes a streaming DataFrame and returns the running query. When restarted
with the same workspace, a query resumes from its checkpoint without losing or duplicating rows.
"""
