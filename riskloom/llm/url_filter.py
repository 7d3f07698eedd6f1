"""URL allowlist and blocklist filtering that uses Bloom filter cascades to avoid joining or shuffling pages.

A rule's key is its host concatenated with its path. A URL's candidate keys combine each host suffix with each path
prefix whose length matches a rule's path. One cascade, built over the candidate keys of all URLs, tests whether a key
belongs to a rule. A second, built over the rule keys, tests whether that rule blocks. Only built-in DataFrame
functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    least,
    left,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from riskloom.llm.bloom import BloomFilterCascade

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule``, and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``action`` (``allow`` or ``block``). A rule matches its host and
    all subdomains (ASCII case-insensitive) when its path is a prefix of the URL's path. The longest match takes
    precedence, with ties broken by the longer host. If no rule matches, ``rule`` is null and the verdict
    is ``default``.

    - A null URL, or one without ``://``, has an empty host and path and matches no rule.
    - A rule with a null path matches every path on its host. Rules with a missing host, an unknown action or a
      non-empty path that doesn't start with ``/`` are ignored. For the same host and path, block overrides allow.
    - Pages are evaluated independently and are not deduplicated. Empty ``pages`` returns no rows, and with empty
      ``rules`` every page gets ``default``.
    - Existing columns with the same names as the four output columns are overwritten.

    The cascades are exact only for the URLs they were built from, so ``pages`` must not change during execution.
    """
    rules = _prepare_rules(rules)
    rule_stats = rules.select(
        F.max(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    candidates = _candidate_keys(
        max_labels=rule_stats[0] or 1, path_lengths=sorted(rule_stats[1]) or [0]
    )

    rule_filter = BloomFilterCascade.build(
        rules, parsed.select(explode(candidates).alias("key"))
    )
    block_filter = BloomFilterCascade.build(rules.filter(col("action") == BLOCK), rules)

    def pick_longer(acc: Column, key: Column) -> Column:
        return when(F.length(acc) > F.length(key), acc).otherwise(key)

    longest_match = aggregate(
        F.filter(candidates, lambda key: rule_filter.contains(key)),
        lit(None).cast("string"),
        pick_longer,
    )
    rule = col("rule")
    verdict = (
        when(rule.isNull(), default)
        .when(block_filter.contains(rule), BLOCK)
        .otherwise(ALLOW)
    )
    return parsed.withColumn("rule", longest_match).withColumn("verdict", verdict)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        _ascii_lower(col("host")).alias("host"),
        expr("coalesce(path, '') AS path"),
        "action",
    )
    is_valid = (
        col("host").rlike("^[^/]+$")
        & col("path").rlike(r"^(/|\z)")
        & col("action").isin(ALLOW, BLOCK)
    )
    return normalized.filter(is_valid).withColumn("key", concat("host", "path"))


def _candidate_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Return all rule keys that could match ``host`` and ``path``, ordered from shortest to longest host suffix."""
    num_labels = size(split("host", r"\."))
    depths = sequence(lit(1), least(num_labels, lit(max_labels)))
    suffixes = transform(
        depths, lambda depth: call_function("substring_index", "host", lit("."), -depth)
    )
    prefix_lengths = F.filter(
        lit(path_lengths), lambda length: length <= F.length("path")
    )
    prefixes = transform(prefix_lengths, lambda length: left("path", length))
    return flatten(
        transform(
            suffixes, lambda host: transform(prefixes, lambda path: concat(host, path))
        )
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
