"""Structured Streaming jobs: running bar marks, continuous quote ingest and
forecasts that follow newly stored bars.  Every job keeps its progress in a
checkpoint folder and writes per micro-batch in a way that a replayed batch
overwrites rather than duplicates, so a restart resumes without loss or
repeats."""
