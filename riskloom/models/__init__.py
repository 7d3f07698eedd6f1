"""Models trained on frequency tables instead of raw rows.

The source table is scanned once. Later passes also run as Spark jobs, but their cost depends only on the number of
distinct feature combinations.
"""
