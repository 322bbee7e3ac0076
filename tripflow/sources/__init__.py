"""Sources: source records, object listings, the typed raw layer and load-once ingest."""
