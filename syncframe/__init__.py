"""Spark jobs that sync data between web shops and a CRM.

Shop rows are staged in *buffer* tables until the CRM polls for them. CRM records arrive as JSON
changes and are applied to *mirror* tables. Each layer builds on the ones listed before it:

- ``functions``: column expressions for statuses, JSON values and timestamps.
- ``operators``: DataFrame transformations that implement the sync rules.
- ``sources``: snapshots, landed files, databases and the store that jobs commit to.
- ``jobs``: operators bound to a store, safe to interrupt and rerun.
- ``streaming``: Structured Streaming versions of the same jobs, and live monitors.
- ``plans``: predefined pipelines and reports that need only a session and a data directory.
"""
