"""Raw schemas, readers, ingest and versioned storage."""
