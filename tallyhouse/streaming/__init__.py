"""Structured Streaming jobs: keep facts and audits current as delivered lines arrive."""
