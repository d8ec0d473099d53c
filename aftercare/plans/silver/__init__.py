"""Silver: typed and cleaned tables, one per subject area."""
