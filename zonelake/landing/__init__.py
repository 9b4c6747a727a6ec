"""Landing zone: ingest downloaded files and API responses as raw records."""
