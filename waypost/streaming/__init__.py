"""Structured Streaming jobs: the polling loop, the routing table, live request stats."""
