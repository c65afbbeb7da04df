"""Synchronizing stored tables with source changes: merges, history, late-arriving data and erasure."""
