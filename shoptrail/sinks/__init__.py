"""Sinks: warehouse tables, idempotent merges, the string-typed table writer and CSV exports."""
