"""Incremental jobs: running per-key results kept current as rows arrive."""
