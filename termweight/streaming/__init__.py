"""Structured Streaming versions of the counting and scoring jobs.

The stream is the feed of delivered lines (the ``corpus_lines`` layout); the
stop list and the file listing are static. The same DataFrame operators as in
batch mode run on the stream, and results leave through an idempotent
per-batch changelog so a restart from the checkpoint neither loses nor
double-counts a batch.
"""
