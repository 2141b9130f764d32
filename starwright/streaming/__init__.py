"""Structured Streaming jobs that incrementally update stored tables from file sources.

Each ``follow_*`` function processes the files added to a landing directory (``inbox``) since its last run and
then returns, so it can be scheduled at any interval. Each ``stream_*`` job replays a staging table
through a landing directory in several batches and returns the stored result.
"""
