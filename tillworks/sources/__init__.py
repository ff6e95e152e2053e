"""Data sources and sinks: explicit schemas, landing folders and the warehouse."""
