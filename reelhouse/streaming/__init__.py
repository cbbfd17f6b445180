"""Structured Streaming jobs on the change feed.

Changes can arrive weeks late and none may be dropped, so no job uses a watermark. Instead, state is
limited to a few columns and stored on disk.
"""
