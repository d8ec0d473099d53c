"""Structured Streaming jobs that update tables incrementally as files arrive.

Each ``start_*`` function takes the lake and a :class:`~aftercare.streaming.feeds.Feed`, and returns the
running query. Checkpoints and state are stored in the lake, so a stopped job resumes without losing or duplicating
rows. No job uses a watermark, so late readings and requests are always processed.
"""
