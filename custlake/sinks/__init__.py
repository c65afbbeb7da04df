"""Sinks that write files and publish them as external catalog tables."""
