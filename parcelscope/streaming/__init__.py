"""Structured Streaming jobs. None uses a watermark, because late-arriving rows must never be dropped."""
