"""DataFrame operators: numbering, expansion, checks, deduplication, estimates and reports."""
