"""Structured Streaming jobs that incrementally update stored tables as files arrive.

None of them sets a watermark: polls are corrected and re-sent months later, so late data must never
be dropped. Their results do not depend on batch boundaries, arrival order or restarts.
"""
