"""Structured Streaming versions of the jobs: running tables kept up to date as inputs arrive."""
