"""End-to-end jobs and the named queries that run them over a folder of input tables."""
