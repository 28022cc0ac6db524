"""Structured Streaming jobs that update warehouse tables as files arrive.

None of them uses a watermark: trips can arrive months late and must still be counted exactly once.
"""
