"""Batch jobs that turn sessions and the event feed into orders joined with their events."""
