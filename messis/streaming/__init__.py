"""Incremental jobs over invoice streams."""
