"""Exploratory analysis of the cleaned contacts table."""
