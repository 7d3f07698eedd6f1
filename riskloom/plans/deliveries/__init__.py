"""Delivery ingestion: CSV loading, the weekly feed, and end-to-end pipelines from raw table to reports."""
