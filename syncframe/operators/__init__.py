"""DataFrame transformations that implement the sync rules. None of them modifies a table."""
