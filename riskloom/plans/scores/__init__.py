"""Evaluation of default probabilities from internal models or an external agency."""
