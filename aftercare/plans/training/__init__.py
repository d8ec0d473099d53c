"""Fit models on the train split and evaluate them on the held-out splits."""
