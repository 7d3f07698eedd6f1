"""Quality filtering by weak supervision, using only built-in DataFrame functions.

Each rule evaluates one text ratio and votes good, votes bad or abstains. A label model estimates each rule's
accuracy from the votes on the whole corpus, and texts that are likely to be good are kept. Unlike a filter that
requires every rule to pass, it does not drop a text over a single bad vote from an unreliable rule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    expr,
    greatest,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    when,
)

from riskloom.llm.corpus import ROW_KEY, select_keyed_texts, exclude_rows
from riskloom.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from riskloom.operators.frames import literal_rows
from riskloom.runtime import store


@dataclass(frozen=True)
class Rule:
    """A labelling rule based on ``ratio``, a SQL expression over the text metrics.

    Votes good inside the ``usual`` range and bad outside the ``tolerable`` range. Abstains in between or on null.
    """

    name: str
    ratio: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.ratio)
        return (
            when(value.between(*self.usual), GOOD)
            .when(~value.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.03), (0, 0.2)),
    Rule("letters", "try_divide(n_letters, word_chars)", (0.88, 1), (0.8, 1)),
    Rule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.1),
        (0, 0.25),
    ),
    Rule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.15), (0, 0.4)),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", (0, 0.03), (0, 0.2)),
    Rule(
        "sentence_ends",
        "try_divide(n_sentence_ends, n_words)",
        (0.03, 0.3),
        (0.005, 0.5),
    ),
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 8), (3, 10)),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.5)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines - 1)", (0, 0.1), (0, 0.5)),
    Rule(
        "vocabulary",
        "try_divide(n_distinct_words, sqrt(n_words))",
        (5, math.inf),
        (3, math.inf),
    ),
)

# Sorting makes duplicate word trigrams adjacent. Each matching pair covers the three words of both occurrences.
_REPEATED_WORDS_SQL = """
    CASE WHEN size(windows) < 2 THEN 0 ELSE size(array_distinct(flatten(transform(
        filter(sequence(1, size(windows) - 1), i ->
            windows[i].third = windows[i - 1].third
            AND windows[i].second = windows[i - 1].second
            AND windows[i].first = windows[i - 1].first),
        i -> concat(
            sequence(windows[i].place, windows[i].place + 2),
            sequence(windows[i - 1].place, windows[i - 1].place + 2)))))) END"""

_METRIC_EXPRESSIONS = {
    "n_words": "size(words)",
    "word_chars": "length(joined)",
    "n_symbols": "length(marks) - length(translate(marks, '#*$%&|<>', ''))",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _REPEATED_WORDS_SQL,
    "n_lines": "size(lines)",
    "n_distinct_words": "size(array_distinct(words))",
    "n_letterless_words": r"regexp_count(' ' || text, r'\s[^\s\p{L}]++(?!\S)')",
    "n_letters": "length(joined) - length(marks)",
    "n_capitals": "length(marks_and_capitals) - length(marks)",
    "n_exclamations": "length(marks) - length(replace(marks, '!'))",
    "n_sentence_ends": "length(marks) - length(translate(marks, '.!?。', ''))",
}


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's key and the metrics used by the rules, computed over the full text without a shuffle.

    Words are delimited by ASCII whitespace. Lines are split on ``\\n``, and blank lines are ignored.
    ``n_dup_lines`` counts the lines that duplicate an earlier line, and ``n_repeat_words`` counts the words covered
    by any word trigram that occurs more than once in the text.
    """
    tokenized = select_keyed_texts(docs).withColumns(
        {
            "words": expr(r"regexp_extract_all(text, r'\S+', 0)"),
            "lines": expr(r"filter(split(text, '\n'), line -> line RLIKE r'\S')"),
        }
    )
    trigram_count = greatest(size("words") - 2, lit(0))
    starts = {"first": 1, "second": 2, "third": 3}
    shifted = [
        F.slice("words", start, trigram_count).alias(name)
        for name, start in starts.items()
    ]
    positions = F.slice(sequence(lit(0), trigram_count), 1, trigram_count).alias(
        "place"
    )
    features = (
        tokenized.withColumn("windows", sort_array(arrays_zip(*shifted, positions)))
        .withColumn("joined", array_join("words", ""))
        .withColumn(
            "marks_and_capitals", regexp_replace("joined", r"[\p{Ll}\p{Lo}\p{M}]+", "")
        )
        .withColumn("marks", regexp_replace("marks_and_capitals", r"\p{L}+", ""))
    )
    return features.select(
        *ROW_KEY,
        *[
            expr(sql).cast("bigint").alias(name)
            for name, sql in _METRIC_EXPRESSIONS.items()
        ],
    )


class QualityFilter:
    """Computes text metrics once, fits the label model to the votes on the whole corpus, and classifies every row.

    A text fails the hard filters (``base_failed``) if it has fewer than ``min_words`` words, or more than
    ``max_repeat_pct`` percent of its words are in repeated trigrams. Any other text is ``kept`` if its ``quality``,
    the posterior probability that it is good, is at least ``min_quality``.

    - A null or empty text has no words, so all its metrics are 0, every rule abstains, and it fails the hard filters.
    - Long texts are processed without truncation, in O(n log n) time.
    - Every row contributes to the fit and is scored only on its text, even if its id is null or duplicated.
    - An empty corpus returns empty results. Other columns are ignored, regardless of their names.
    """

    def __init__(
        self,
        docs: DataFrame,
        rules: Sequence[Rule] = PROSE_RULES,
        min_quality: float = 0.5,
        min_words: int = 50,
        max_repeat_pct: int = 50,
    ):
        self.docs, self.rules = docs, rules
        word_count = col("n_words")
        base_failed = (word_count < min_words) | (
            100 * col("n_repeat_words") > max_repeat_pct * word_count
        )
        votes = array(*[rule.vote() for rule in rules])
        with_votes = store(compute_text_metrics(docs)).withColumns(
            {"base_failed": base_failed, "votes": votes}
        )
        self.model = fit_label_model(with_votes, "votes", len(rules))
        scored = with_votes.withColumn("quality", self.model.probability(col("votes")))
        self._verdicts = scored.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= min_quality)
        )

    def verdicts(self) -> DataFrame:
        """Return each row's key, metrics, ``base_failed``, ``votes``, ``quality`` and ``kept``."""
        return self._verdicts

    def kept(self) -> DataFrame:
        """Return the input rows that pass the filter, unchanged."""
        return exclude_rows(self.docs, self._verdicts.filter(~col("kept")))

    def rule_accuracies(self) -> DataFrame:
        """Return each rule's estimated accuracy on good and on bad texts, excluding abstentions."""
        rows = list(
            zip(
                [rule.name for rule in self.rules],
                self.model.on_good,
                self.model.on_bad,
                strict=True,
            )
        )
        return literal_rows(
            self.docs.sparkSession, rows, "rule string, on_good double, on_bad double"
        )
