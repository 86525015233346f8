"""Column-level helpers: characters, value text forms and global positions."""
