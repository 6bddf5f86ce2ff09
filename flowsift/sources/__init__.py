"""Data sources and sinks: Parquet tables, CSV captures and the workspace of saved outputs."""
