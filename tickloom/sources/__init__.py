"""Quote data sources and storage."""
