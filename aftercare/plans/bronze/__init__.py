"""Bronze layer: ingestion and validation of unmodified, all-string copies of the raw exports."""
