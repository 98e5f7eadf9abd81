"""Predefined jobs and reports. Each is called as ``plan(spark, data_dir)`` and returns a DataFrame.

`data_dir` is a snapshot directory (see `sources.snapshots`). Reports also accept a store root,
in which case they read its latest version. Plans that write take a `store_dir`; without one they
do a trial run into a new store in the shared checkpoint directory. No plan modifies `data_dir`.
"""
