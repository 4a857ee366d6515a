"""Table readers, export-file parsing and incremental ingest."""
