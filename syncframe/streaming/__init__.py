"""Structured Streaming jobs that persist their state in a store and resume after a restart."""
