"""Read tables from folders, catalogs and databases, and write them atomically.

Inputs and published files are never overwritten or deleted.
"""
