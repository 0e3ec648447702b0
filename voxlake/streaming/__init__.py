"""Structured Streaming versions of the event analytics.

Sources produce event-file rows (``folder, file_name, written_at, body``) or
request rows as a stream; the same operators as the batch jobs run on them.
Sinks are ``foreachBatch`` writers keyed by the micro-batch id, so replaying a
batch after a failure rewrites the same output instead of adding to it, and
checkpoints let a stopped query resume without loss or double counting.
"""
