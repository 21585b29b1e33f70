"""Data quality validation, profiling and cleaning to prepare tables for loading."""
