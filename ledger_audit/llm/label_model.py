"""Estimate the accuracy of labeling rules without ground-truth labels.

Implements the Dawid and Skene (1979) model. Each rule has two accuracies, one on good rows and one on bad rows,
and abstentions carry no information. Rows with the same votes are equivalent under the model, so Spark counts
rows per vote pattern and expectation-maximization (EM) runs on those counts. There are at most ``3 ** n``
patterns for ``n`` rules, regardless of the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prior rule accuracy and the prior's weight as a fraction of the rows. The prior breaks the symmetry between
# the good and bad classes and prevents any single vote from being treated as certain.
_PRESUMED_ACCURACY, _PRESUMED_SHARE = 0.9, 0.02

_TOLERANCE, _MAX_STEPS = 1e-9, 500


class Accuracy(NamedTuple):
    """A rule's accuracy on good rows and on bad rows, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: bool) -> float:
        """Return the log-likelihood ratio of a vote. A worse-than-chance rule is ignored, not inverted."""
        if self.on_good + self.on_bad <= 1:
            return 0.0
        return math.log(
            self.on_good / (1 - self.on_bad)
            if vote
            else (1 - self.on_good) / self.on_bad
        )


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: Mapping[str, Accuracy]

    @classmethod
    def fit(cls, votes: DataFrame, max_false_alarm_rate: float = 0.5) -> LabelModel:
        """Fit the model on all rows. Each column is a rule: true for good, false for bad and null to abstain.

        ``max_false_alarm_rate`` caps the estimated fraction of good rows that a rule votes against. Without it,
        the most common kind of bad row would be classified as good in a dataset dominated by it.
        """
        pattern_counts = sorted(
            votes.groupBy(F.struct(*votes.columns)).count().collect(), key=str
        )
        total = sum(count for _, count in pattern_counts)
        frequencies = [
            (
                {
                    rule: vote
                    for rule, vote in pattern.asDict().items()
                    if vote is not None
                },
                count / total,
            )
            for pattern, count in pattern_counts
        ]
        model = cls(
            0.5,
            dict.fromkeys(
                votes.columns, Accuracy(_PRESUMED_ACCURACY, _PRESUMED_ACCURACY)
            ),
        )
        for _ in range(_MAX_STEPS):
            previous_model = model
            model = model._improved(frequencies, 1 - max_false_alarm_rate)
            if (
                math.dist(previous_model._parameters(), model._parameters())
                < _TOLERANCE
            ):
                break
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given a struct of its votes."""
        log_odds = F.lit(self._prior_log_odds())
        for rule, accuracy in self.accuracies.items():
            vote = votes[rule]
            log_odds += (
                F.when(vote, accuracy.evidence(True))
                .when(~vote, accuracy.evidence(False))
                .otherwise(0)
            )
        return 1 / (1 + F.exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _parameters(self) -> list[float]:
        return [
            self.good_share,
            *(value for accuracy in self.accuracies.values() for value in accuracy),
        ]

    def _improved(
        self,
        frequencies: Sequence[tuple[Mapping[str, bool], float]],
        min_sensitivity: float,
    ) -> LabelModel:
        """Run one EM iteration: compute each pattern's expected class weights, then re-estimate the parameters."""
        evidence = {
            (rule, vote): acc.evidence(vote)
            for rule, acc in self.accuracies.items()
            for vote in (False, True)
        }
        on_good = dict.fromkeys(evidence, 0.0)
        on_bad = dict.fromkeys(evidence, 0.0)
        total_good = 0.0
        for pattern, freq in frequencies:
            good_weight = freq / (
                1
                + math.exp(
                    -self._prior_log_odds() - sum(map(evidence.get, pattern.items()))
                )
            )
            total_good += good_weight
            for rule_vote in pattern.items():
                on_good[rule_vote] += good_weight
                on_bad[rule_vote] += freq - good_weight
        accuracies = {
            rule: Accuracy(
                max(
                    min_sensitivity,
                    _smoothed_rate(
                        on_good[rule, True], on_good[rule, False], _PRESUMED_ACCURACY
                    ),
                ),
                _smoothed_rate(
                    on_bad[rule, False], on_bad[rule, True], _PRESUMED_ACCURACY
                ),
            )
            for rule in self.accuracies
        }
        return LabelModel(
            _smoothed_rate(
                total_good, sum(freq for _, freq in frequencies) - total_good, 0.5
            ),
            accuracies,
        )


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    return (successes + prior * _PRESUMED_SHARE) / (
        successes + failures + _PRESUMED_SHARE
    )
