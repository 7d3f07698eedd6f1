"""Pipelines that transform raw input into the cleaned contacts table."""
