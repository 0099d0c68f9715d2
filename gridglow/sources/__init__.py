"""Data sources and storage: schemas, readers, sinks and file-backed tables."""
