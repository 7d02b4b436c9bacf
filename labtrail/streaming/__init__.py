"""Structured Streaming forms of the incremental jobs.

Sources are file streams over Bronze (or a listing folder); each trigger runs
with ``availableNow`` so a scheduled job processes everything pending and
stops.  Sinks use ``foreachBatch`` and write one folder per batch id, so a
batch replayed after a failure rewrites the same folder: the checkpoint plus
idempotent batch output give each landing run exactly one effect.
"""
