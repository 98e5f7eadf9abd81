"""Readers and writers for snapshots, landing files, databases and the store."""
