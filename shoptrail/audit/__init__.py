"""Audit logging and reporting for reads and joins."""
