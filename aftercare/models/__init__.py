"""Risk models, trained and scored with Spark on full dataset splits."""
