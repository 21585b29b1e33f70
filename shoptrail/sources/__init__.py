"""Sources: raw tables with explicit schemas, session shards, remote databases and SQL files."""
