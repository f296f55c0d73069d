"""Structured Streaming jobs. Each job resumes after a restart without losing or duplicating rows.

In jobs that need per-key event ordering, a ranking or a late-data output, each micro-batch emits the
rows finalized by the watermark and runs the batch plans on them. Only the remaining rows are buffered
for the next batch. As a result, no state is held in Python, and a hot key is split across tasks exactly
as in a batch job. The other jobs use Spark's built-in watermarks, windows and joins.
"""
