"""Structured Streaming jobs that update tables as files arrive in an inbox directory.

No job uses a watermark, so late-arriving edits and pages are always processed.
"""
