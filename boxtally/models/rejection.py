"""Predict the probability that a drafted script is rejected, based on past review verdicts."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    size,
)

from boxtally.functions import notation, sql_text
from boxtally.functions.columns import extract_all_matches
from boxtally.scaling import checkpoint_to_shared_folder, repartition_for_parallelism
from boxtally.schemas import DIMENSIONS

# Features that indicate a faulty script, as SQL over the columns ``with_script_features`` derives.
_FEATURE_EXPRESSIONS = (
    "sql_query IS NULL",
    "supported",
    "supported AND size(array_distinct(tested)) < dimensions",
    "size(array_distinct(tested)) / dimensions",
    "log1p(size(tested) - size(array_distinct(tested)))",
    "log1p(boxes)",
    "boxes > 1 AND size(tested) = size(array_distinct(tested))",
    "names_group != tests_bank",
    "prompt_version",
)


def with_script_features(scripts: DataFrame) -> DataFrame:
    """Add a ``features`` vector describing each script and its consistency with its equation."""
    script = col("sql_query")
    masked_sql = lower(regexp_replace(script, "'[^']*+'", "''"))
    derived_cols = {
        "supported": sql_text.is_supported_sum(script, DIMENSIONS),
        "tested": extract_all_matches(masked_sql, rf"\b(?:{'|'.join(DIMENSIONS)})\b"),
        "dimensions": lit(len(DIMENSIONS)),
        "tests_bank": masked_sql.rlike(r"\bbank\b"),
        "boxes": size(array_distinct(notation.box_codes("original_equation"))),
        "names_group": size(notation.bank_groups("original_equation")) > 0,
    }
    feature_array = array(
        *(expr(f"coalesce(double({feature}), 0)") for feature in _FEATURE_EXPRESSIONS)
    )
    return scripts.withColumns(derived_cols).select(
        *scripts.columns, array_to_vector(feature_array).alias("features")
    )


def predict_script_rejection(scripts: DataFrame, score_from: date) -> DataFrame:
    """Return a ``rejection_risk`` from 0 to 1 for each script dated ``score_from`` or later.

    A logistic regression is trained on the verdicts of earlier scripts only. If the training set
    does not contain both classes, no model is fitted and every risk is 0.5.
    """
    dated_scripts = repartition_for_parallelism(
        scripts.filter("reporting_date IS NOT NULL"), "script_id"
    )
    features_df = checkpoint_to_shared_folder(
        with_script_features(dated_scripts).select(
            "script_id",
            "aggregate_name",
            "features",
            (col("reporting_date") >= score_from).alias("to_score"),
            expr(
                "CASE review_verdict WHEN 'rejected' THEN 1D WHEN 'accepted' THEN 0D END AS label"
            ),
        )
    )
    training_df = features_df.filter("NOT to_score AND label IS NOT NULL")
    scoring_df = features_df.filter("to_score").drop("label")
    if training_df.select("label").distinct().count() < 2:
        return scoring_df.select(
            "script_id", "aggregate_name", lit(0.5).alias("rejection_risk")
        )
    model = LogisticRegression(regParam=0.01, tol=1e-3).fit(training_df)
    risk = vector_to_array("probability")[1].alias("rejection_risk")
    return model.transform(scoring_df).select("script_id", "aggregate_name", risk)
