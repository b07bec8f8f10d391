"""Readers for the raw feeds and connectors to the systems they come from, plus table sinks."""
