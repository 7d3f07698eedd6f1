"""Reports on term deposit conversion from campaign calls."""
