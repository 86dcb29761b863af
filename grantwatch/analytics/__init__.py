"""Audit analytics over snapshots, change logs and the event history."""
