"""Structured Streaming jobs: landing delivery files, deduplicating deliveries, keeping
daily totals and entity tables current, and maintaining card velocity features.

Every job keeps a checkpoint, so a stopped query restarts where it left off, and
writes each micro-batch idempotently, so a replayed micro-batch changes nothing.
"""
