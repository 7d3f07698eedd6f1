"""DataFrame operators that take column names as arguments and are independent of the bank's schema.

Most statistics depend only on how often each value occurs, so their operators take a *frequency table*
(see ``counting.materialize_counts``): one row per combination of values, with its row count in ``n``. This way
the source is scanned once, heavily skewed values are pre-aggregated before the shuffle, and any number of
statistics can reuse the result. By convention, these arguments are named ``counts``.
"""
