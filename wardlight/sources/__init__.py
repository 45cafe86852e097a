"""Data sources and sinks: schemas, readers, writers and persisted tables."""
