"""Incremental jobs over person files arriving as a stream."""
