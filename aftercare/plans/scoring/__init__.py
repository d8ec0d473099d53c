"""Risk scores for discharges, discharge options and requests."""
