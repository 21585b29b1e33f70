"""Incremental jobs that keep tables up to date as late, duplicate and corrected data arrives."""
