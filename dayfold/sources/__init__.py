"""Data sources and sinks: the stage folder, catalog tables and exported files."""
