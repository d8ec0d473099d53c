"""Gold layer: the discharge index, its labels, and the analytical dataset."""
