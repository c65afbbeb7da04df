"""Structured Streaming jobs that incrementally update tables as files arrive.

No job sets a watermark, so late data is always processed and a bad future timestamp cannot cause rows to be dropped.
"""
