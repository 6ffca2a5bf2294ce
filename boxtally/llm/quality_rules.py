"""Quality filtering by weak supervision: rule accuracies are estimated from how their votes agree.

The label model is that of Dawid and Skene (1979). Quality is a latent class, and each rule has one
accuracy on good documents and one on bad ones. No labels are needed and no Python runs on
executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from boxtally.llm.text_statistics import COUNT_COLUMNS, with_statistics
from boxtally.scaling import written_out

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Document counts are collected per vote pattern, and there are up to 3 ** n_rules patterns.
MAX_RULES = 12

Votes = tuple[int, ...]


@dataclass(frozen=True)
class Rule:
    """A labelling rule: two SQL predicates on the text statistics. It abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return a column expression for the rule's vote."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "symbols_per_word > 0.1", "symbols_per_word < 0.02"),
    Rule("letters", "letter_share < 0.7", "letter_share > 0.93"),
    Rule("capitals", "capital_share > 0.5", "capital_share < 0.15"),
    Rule("stops", "stops_per_word > 0.75", "stops_per_word BETWEEN 0.02 AND 0.25"),
    Rule(
        "length",
        "mean_word_length NOT BETWEEN 2.5 AND 12",
        "mean_word_length BETWEEN 4 AND 7",
    ),
    Rule("echoes", "echo_share > 0.25", "echo_share < 0.1"),
    Rule(
        "variety",
        "distinct_word_share * sqrt(n_words) < 2.5",
        "distinct_word_share > 0.6",
    ),
    Rule("passages", "repeat_word_share > 0.3", "repeat_word_share < 0.1"),
    Rule("lines", "dup_line_share > 0.6", "dup_line_share < 0.2"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy on each class."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def _evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio per vote, or 0 if it is no better than chance."""
        return [
            {
                GOOD: max(math.log(good_accuracy / (1 - bad_accuracy)), 0.0),
                BAD: min(math.log((1 - good_accuracy) / bad_accuracy), 0.0),
                ABSTAIN: 0.0,
            }
            for good_accuracy, bad_accuracy in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def _prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posteriors(self, patterns: Sequence[Votes]) -> list[float]:
        """Return the posterior probability that a document is good, for each vote pattern."""
        rule_weights = self._evidence()
        totals = (
            sum(weights[vote] for weights, vote in zip(rule_weights, votes))
            for votes in patterns
        )
        return [1 / (1 + math.exp(-self._prior() - total)) for total in totals]

    def posterior_column(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, for a column of vote arrays."""
        log_odds = lit(self._prior())
        for rule_index, weights in enumerate(self._evidence()):
            vote = votes[rule_index]
            log_odds += (
                when(vote == GOOD, weights[GOOD])
                .when(vote == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    pattern_counts: Mapping[Votes, int],
    n_rules: int,
    *,
    max_passes: int = 200,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Estimate rule accuracies by expectation-maximisation, from document counts per vote pattern.

    Documents are initialised as good if no rule votes bad, which also determines which latent class
    is the good one. Every proportion is smoothed with pseudocounts of four successes in five
    documents.
    """
    patterns = sorted(pattern_counts)
    posteriors = [float(BAD not in votes) for votes in patterns]

    def smoothed_ratio(successes: float, total: float) -> float:
        return (successes + 4) / (total + 5)

    def estimate_accuracies(
        weights: list[float], correct_vote: int
    ) -> tuple[float, ...]:
        return tuple(
            smoothed_ratio(
                sum(
                    w
                    for w, votes in zip(weights, patterns)
                    if votes[rule_index] == correct_vote
                ),
                sum(
                    w
                    for w, votes in zip(weights, patterns)
                    if votes[rule_index] != ABSTAIN
                ),
            )
            for rule_index in range(n_rules)
        )

    for _ in range(max_passes):
        good_counts = [
            pattern_counts[votes] * posterior
            for votes, posterior in zip(patterns, posteriors)
        ]
        bad_counts = [
            pattern_counts[votes] - n_good
            for votes, n_good in zip(patterns, good_counts)
        ]
        model = LabelModel(
            smoothed_ratio(sum(good_counts), sum(pattern_counts.values())),
            estimate_accuracies(good_counts, GOOD),
            estimate_accuracies(bad_counts, BAD),
        )
        prev_posteriors, posteriors = posteriors, model.posteriors(patterns)
        if all(
            abs(old - new) < tolerance for old, new in zip(prev_posteriors, posteriors)
        ):
            break
    return model


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, min_probability: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Score documents by the weighted votes of ``rules``; return the results and the fitted model.

    Each input row produces one row with ``doc_id``, the ``text_statistics.COUNT_COLUMNS``, and

    - ``base_failed``: the text has under 20 words, or over 30% of them are in repeated passages;
    - ``kept``: ``base_failed`` is false and the probability is at least ``min_probability``;
    - ``quality_probability``, and ``votes``: 1 for good, -1 for bad and 0 to abstain, per rule.

    The model is fitted on all rows with at least 20 words, including duplicates; ratios are
    unreliable for shorter texts. A null or empty text has no words and fails. Texts are never
    truncated, null ids pass through, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    votes = array(*(rule.vote() for rule in rules)).alias("votes")
    votes_df = written_out(
        with_statistics(docs.select("doc_id", "text")).select(
            "doc_id", *COUNT_COLUMNS, votes
        )
    )
    too_short = col("n_words") < MIN_WORDS
    pattern_counts = votes_df.filter(~too_short).groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )

    base_failed = too_short | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    probability = model.posterior_column(col("votes"))
    results_df = votes_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("quality_probability"),
        "votes",
    )
    return results_df, model
