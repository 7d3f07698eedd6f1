"""Estimate the accuracy of labelling rules from their agreement, without ground truth (Dawid and Skene, 1979).

Each row has a latent class, good or bad, and votes are conditionally independent given that class. Each rule has
one accuracy per class, and abstentions carry no evidence. Rows with identical votes are interchangeable, so Spark
aggregates all rows into vote pattern counts and expectation-maximisation (EM) runs on those counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1
# Limits the vote patterns collected to the driver to 3 ** MAX_RULES.
MAX_RULES = 12

# Priors: most rows are good, a rule rarely rejects a good row, and each rule detects only some kinds of bad row.
# They initialise EM, and each has a pseudo-count of _PRIOR_WEIGHT rows.
_BELIEVED_GOOD_SHARE = 0.8
_BELIEVED_ON_GOOD = 0.99
_BELIEVED_ON_BAD = 0.4
_PRIOR_WEIGHT = 20
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9

VotePatterns = Sequence[tuple[Sequence[int], int]]


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows, and each rule's accuracy on good rows (``on_good``) and bad rows (``on_bad``)."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return the vote's log-likelihood ratio: its contribution to the log odds that the row is good."""
        if vote == GOOD:
            return math.log(self.on_good[rule_index] / (1 - self.on_bad[rule_index]))
        return (
            math.log((1 - self.on_good[rule_index]) / self.on_bad[rule_index])
            if vote == BAD
            else 0.0
        )

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds)
        for i in range(len(self.on_good)):
            log_odds += lit([self.evidence(i, vote) for vote in (BAD, ABSTAIN, GOOD)])[
                votes[i] - BAD
            ]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(df: DataFrame, votes_col: str, rule_count: int) -> LabelModel:
    """Fit the model to the vote arrays in ``votes_col`` using EM. Empty input returns the priors."""
    if rule_count > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote")
    patterns = sorted(map(tuple, df.groupBy(votes_col).count().collect()))
    model = LabelModel(
        _BELIEVED_GOOD_SHARE,
        (_BELIEVED_ON_GOOD,) * rule_count,
        (_BELIEVED_ON_BAD,) * rule_count,
    )
    posteriors = _e_step(model, patterns)
    for _ in range(_MAX_ITERATIONS):
        model = _m_step(patterns, posteriors, rule_count)
        prev_posteriors = posteriors
        posteriors = _e_step(model, patterns)
        if math.dist(prev_posteriors, posteriors) < _TOLERANCE:
            break
    return model


def _e_step(model: LabelModel, patterns: VotePatterns) -> list[float]:
    log_ratios = [
        sum(model.evidence(i, vote) for i, vote in enumerate(votes))
        for votes, _ in patterns
    ]
    return [
        1 / (1 + math.exp(-model.prior_log_odds - log_ratio))
        for log_ratio in log_ratios
    ]


def _m_step(
    patterns: VotePatterns, posteriors: Sequence[float], rule_count: int
) -> LabelModel:
    good = [
        count * posterior
        for (_, count), posterior in zip(patterns, posteriors, strict=True)
    ]
    bad = [
        count * (1 - posterior)
        for (_, count), posterior in zip(patterns, posteriors, strict=True)
    ]

    def smoothed_rate(hits: float, misses: float, prior: float) -> float:
        return (hits + _PRIOR_WEIGHT * prior) / (hits + misses + _PRIOR_WEIGHT)

    def count_votes(weights: Sequence[float], rule_index: int, vote: int) -> float:
        return sum(
            weight
            for (votes, _), weight in zip(patterns, weights, strict=True)
            if votes[rule_index] == vote
        )

    rule_ids = range(rule_count)
    on_good = [
        smoothed_rate(
            count_votes(good, i, GOOD), count_votes(good, i, BAD), _BELIEVED_ON_GOOD
        )
        for i in rule_ids
    ]
    on_bad = [
        smoothed_rate(
            count_votes(bad, i, BAD), count_votes(bad, i, GOOD), _BELIEVED_ON_BAD
        )
        for i in rule_ids
    ]
    # Clamp each rule to no worse than chance, so its votes are never inverted. This prevents label switching.
    on_bad = [max(on_bad[i], 1 - on_good[i]) for i in rule_ids]
    return LabelModel(
        smoothed_rate(sum(good), sum(bad), _BELIEVED_GOOD_SHARE),
        tuple(on_good),
        tuple(on_bad),
    )
