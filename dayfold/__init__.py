"""Configuration-driven daily Spark loads that build snapshot history tables and documents from dated files."""

__version__ = "0.1.0"
