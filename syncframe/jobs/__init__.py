"""Jobs that write to a store. Each commits atomically and is safe to rerun."""
