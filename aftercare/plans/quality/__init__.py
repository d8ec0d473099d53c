"""Data quality reports for the source, Silver and Gold tables."""
