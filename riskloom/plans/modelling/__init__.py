"""Default risk models trained on the clean table."""
