"""An interpretable quality classifier: a small set of weighted rules over text statistics.

This is RuleFit (Friedman and Popescu, 2008). A random forest generates candidate rules, one for the
path to each node, and a lasso logistic regression selects a sparse subset of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from boxtally.llm.corpus import PassthroughColumns
from boxtally.llm.samples import count_by_class, labelled_sample, prepare_training_data
from boxtally.llm.text_statistics import RATIO_COLUMNS, with_statistics
from boxtally.scaling import cached, written_out

FEATURES = ("n_words", *RATIO_COLUMNS)

# Matches one branch in a Spark tree's ``toDebugString``. The indentation gives its depth.
_BRANCH_PATTERN = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above``, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Conjunction = tuple[Condition, ...]


def _rule_to_sql(rule: Conjunction) -> str:
    return " AND ".join(map(str, rule))


def _indicator(rule: Conjunction) -> Column:
    return expr(f"double({_rule_to_sql(rule)})")


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Conjunction, float]

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {_rule_to_sql(rule)}" for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.2f} always", *lines])

    def probability(self) -> Column:
        """Return the predicted probability as one column expression over the text statistics."""
        terms = [_indicator(rule) * weight for rule, weight in self.weights.items()]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def parse_tree_paths(debug_string: str) -> Iterator[Conjunction]:
    """Yield the path to each node in a tree's debug string, dropping redundant conditions."""
    path: list[Condition] = []
    for indent, feature, operator, threshold in _BRANCH_PATTERN.findall(debug_string):
        path[len(indent) :] = [
            Condition(FEATURES[int(feature)], operator == ">", float(threshold))
        ]
        tightest_bounds = {
            (condition.statistic, condition.above): condition for condition in path
        }
        yield tuple(sorted(tightest_bounds.values()))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    trees: int = 24,
    depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on a sample of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``, 1 for good; see ``samples.labelled_sample`` for how
    nulls and duplicates are handled. A larger lasso ``penalty`` selects fewer rules. If either
    class is missing, the model predicts the smoothed fraction of good labels for every text.
    """
    texts_df = labelled_sample(docs, labels, max_rows)
    sample_df = written_out(
        with_statistics(texts_df).select("doc_id", "label", *FEATURES)
    )
    n_bad, n_good = count_by_class(sample_df)
    baseline_model = RuleEnsemble(math.log((n_good + 1) / (n_bad + 1)), {})
    if not (n_bad and n_good):
        return baseline_model

    with cached(prepare_training_data(sample_df, n_bad + n_good)) as train_df:
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, maxBins=256, seed=seed
        )
        feature_cols = [col(name).cast("double") for name in FEATURES]
        fitted_trees = forest.fit(_assemble_features(train_df, feature_cols)).trees
        rules = sorted(
            {
                rule
                for tree in fitted_trees
                for rule in parse_tree_paths(tree.toDebugString)
            }
        )
        if not rules:
            return baseline_model
        lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=50)
        lasso_model = lasso.fit(
            _assemble_features(train_df, [_indicator(rule) for rule in rules])
        )
    weights = zip(rules, lasso_model.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _assemble_features(df: DataFrame, feature_cols: list[Column]) -> DataFrame:
    return df.select("label", array_to_vector(array(*feature_cols)).alias("features"))


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good, without a shuffle.

    A null text is scored as an empty one, whose statistics are all 0. All rows and other columns
    are preserved, including duplicates and nulls, but an existing ``score`` column is overwritten.
    """
    passthrough = PassthroughColumns(docs, "text")
    scored_df = with_statistics(passthrough.frame).withColumn(
        "score", model.probability()
    )
    return passthrough.restore(scored_df, "score")
