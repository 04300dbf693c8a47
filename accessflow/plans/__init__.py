"""End-to-end jobs: read tables by path, run operators, write keyed partitioned tables."""
