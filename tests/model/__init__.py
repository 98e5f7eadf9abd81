"""Pure-Python reference implementations of the query plans, processing one request and row at a time.

This package does not import the library under test. Each query function is named after the plan it
models, takes the tables as lists of dicts and returns the expected rows as dicts.
"""
