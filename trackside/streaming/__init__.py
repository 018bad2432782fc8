"""Structured Streaming jobs.

Each job is a `StreamJob` that can continuously ingest new files from a directory. Each also has a
backfill function that takes a session and a source, replays a stored table through the job in
several micro-batches, and returns the result.
"""
