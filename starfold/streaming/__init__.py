"""Structured Streaming versions of the loads and of the running reports.

Streams read raw feed files as they land in a folder, with the feed's fixed schema. Progress lives in
a checkpoint folder; file sinks commit each micro-batch exactly once, and keyed tables are merged with
one new version per batch id, so a restart that replays a batch rewrites the same version.
"""
