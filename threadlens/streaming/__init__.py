"""Incremental jobs on Structured Streaming.

Each job reads landed records as a stream of files with a declared schema,
runs with ``availableNow`` (take every unprocessed file, then stop) and keeps
its progress - and any operator state - in a checkpoint folder, so a later
run resumes exactly where the last one stopped.
"""
