"""Risk score evaluation and observed survival curves."""
