"""General-purpose, skew-safe DataFrame operators. None sends all rows of a hot key to a single task."""
