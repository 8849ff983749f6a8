"""Structured Streaming jobs: continuous cleansing, running totals, extract
de-duplication and incremental customer merges.  Each job checkpoints its
progress and commits output per micro-batch idempotently, so a restart after a
stop neither loses nor repeats rows."""
