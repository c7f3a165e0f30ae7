"""Typed scans of the stored tables, ingestion of request bodies and JSON sinks."""
