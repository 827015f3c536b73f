"""Structured Streaming jobs that keep the fact, marts and audits current as lines land."""
