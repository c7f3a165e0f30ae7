"""Catalog jobs: joins, snapshots, feeds, searches, collisions, checks, reports."""
