"""LLM-based SQL generation: draft a lookup, fetch its mapping rows, draft a filter and validate it.

A ``Drafter`` takes prompts, one per ``aggregate_name`` and ``prompt_stage``, and adds the columns
``sql_query``, ``drafted_by``, ``prompt_version``, ``replied_at`` and ``error``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    expr,
    forall,
    format_string,
    get,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from boxtally.functions import sql_text
from boxtally.functions.columns import evaluate_once
from boxtally.functions.sql_text import MAPPING_TABLE, POSITIONS_TABLE
from boxtally.operators.mapping import BoxMapping, extract_referenced_boxes
from boxtally.operators.metadata import extract_box_codes, metadata_struct
from boxtally.operators.replies import extract_statements, with_lookup_results
from boxtally.operators.scripts import (
    finalize_scripts,
    render_filter_scripts,
    render_lookup_scripts,
)
from boxtally.scaling import checkpoint_to_shared_folder

Drafter = Callable[[DataFrame], DataFrame]

DRAFT_KEYS = ["aggregate_name", "prompt_stage"]
DRAFT_COLUMNS = (*DRAFT_KEYS, "prompt", "sql_query", "drafted_by", "error")

# Increment this whenever the prompts below change.
PROMPT_VERSION = 2

_ANSWER_INSTRUCTION = (
    "Answer with one SQL statement that starts with SELECT * and ends with a semicolon."
)

LOOKUP_PROMPT = (
    f"Fetch the rows of {MAPPING_TABLE} whose box_code is one of this equation's box_codes. "
    f"Use one IN list and keep the codes exactly as given. {_ANSWER_INSTRUCTION}\nEquation: %s"
)
FILTER_PROMPT = (
    f"Filter {POSITIONS_TABLE} by the dimensions of the mapping rows below. Write one parenthesis "
    "per dimension that joins its values by OR, test null with IS NULL, and join the parentheses "
    f"by AND. {_ANSWER_INSTRUCTION}\nEquation: %s\nDimensions: %s\nMapping rows, or the lookup's error: %s"
)


def make_replay_drafter(replies: DataFrame) -> Drafter:
    """Return a drafter that replays each name's first entry in its latest ``model_replies`` row."""
    fields = struct("sql_query", "prompt_version", "replied_at")
    latest_drafts = (
        extract_statements(replies)
        .groupBy(*DRAFT_KEYS)
        .agg(max_by(fields, struct("reply_id", -col("pos"))).alias("latest"))
        .selectExpr(*DRAFT_KEYS, "latest.*", "'model' AS drafted_by")
    )
    error = when(isnull("drafted_by"), "no_reply").when(
        isnull("sql_query"), "no_statement"
    )
    return lambda prompts: prompts.join(latest_drafts, DRAFT_KEYS, "left").withColumn(
        "error", error
    )


def make_model_drafter(call_model: Callable[[DataFrame], DataFrame]) -> Drafter:
    """Wrap ``call_model``, which adds ``reply_text``, ``replied_at`` and ``error``, as a drafter."""
    statement = get(sql_text.statements("reply_text", col("prompt_stage")), 0)
    draft_cols = {
        "sql_query": statement,
        "drafted_by": lit("model"),
        "prompt_version": lit(PROMPT_VERSION),
        "error": coalesce("error", when(statement.isNull(), "no_statement")),
    }
    return (
        lambda prompts: call_model(prompts).withColumns(draft_cols).drop("reply_text")
    )


def with_rule_based_fallback(
    drafter: Drafter, summations: DataFrame, mapping: BoxMapping
) -> Drafter:
    """Fall back to rule-based SQL where ``drafter`` returns none, preserving its ``error``.

    If no rule-based statement can be built either, the error is ``no_box`` or ``no_mapped_box``.
    """
    lookups = render_lookup_scripts(extract_box_codes(summations))
    filters = render_filter_scripts(extract_referenced_boxes(summations), mapping)
    rule_based_scripts = lookups.selectExpr(
        "aggregate_name", "'lookup'", "sql_query"
    ).union(filters.selectExpr("aggregate_name", "'filter'", "sql_query"))
    fallback_cols = {
        "sql_query": coalesce("sql_query", "by_rule"),
        "drafted_by": expr("nvl2(sql_query, drafted_by, nvl2(by_rule, 'rule', NULL))"),
        "error": expr(
            "nvl2(coalesce(sql_query, by_rule), error, "
            "if(prompt_stage = 'lookup', 'no_box', 'no_mapped_box'))"
        ),
    }
    fallback_df = rule_based_scripts.toDF(*DRAFT_KEYS, "by_rule")
    return (
        lambda prompts: drafter(prompts)
        .join(fallback_df, DRAFT_KEYS, "left")
        .withColumns(fallback_cols)
    )


def draft_lookups_and_filters(
    summations: DataFrame, mapping: BoxMapping, drafter: Drafter
) -> tuple[DataFrame, DataFrame]:
    """Return each summation's drafted lookup, and its drafted filter with the lookup ``result``."""

    def draft_stage(
        df: DataFrame, stage: str, template: str, *template_args: Column
    ) -> DataFrame:
        equation_json = to_json(metadata_struct("original_equation"))
        prompt = format_string(template, equation_json, *template_args)
        prompts = df.withColumns({"prompt_stage": lit(stage), "prompt": prompt})
        return checkpoint_to_shared_folder(drafter(prompts))

    equations = summations.selectExpr("aggregate_name", "equation AS original_equation")
    lookups = draft_stage(equations, "lookup", LOOKUP_PROMPT)
    lookup_results = with_lookup_results(
        lookups, ["aggregate_name"], mapping
    ).selectExpr(*equations.columns, "result", "error AS lookup_error")
    result_or_error = coalesce(
        to_json("result", {"ignoreNullFields": "false"}), "lookup_error"
    )
    dimension_names = lit(", ".join(mapping.dimensions))
    return lookups, draft_stage(
        lookup_results, "filter", FILTER_PROMPT, dimension_names, result_or_error
    )


def finalize_and_validate_scripts(
    filters: DataFrame,
    dimensions: Sequence[str],
    reporting_date: date,
    banks: Sequence[str],
) -> DataFrame:
    """Convert drafted filters to SUM queries for ``reporting_date`` and add a ``valid`` flag.

    A script is valid if it has the supported form, its lookup returned rows, and its filter
    matches all of those rows.
    """
    script = col("sql_query")
    values_by_dimension = map_from_arrays(
        lit(list(dimensions)), array(*(f"result.{name}" for name in dimensions))
    )

    def covers_mapped_values(clause: Column) -> Column:
        values = transform(try_element_at("mapped", clause["column"]), sql_text.literal)
        return values.isNull() | (size(array_except(values, clause["literals"])) == 0)

    is_valid = (
        (array_size("result") > 0)
        & sql_text.is_supported_sum(script, dimensions)
        & forall(
            sql_text.parse_script_clauses(script, dimensions), covers_mapped_values
        )
    )
    return (
        finalize_scripts(filters, reporting_date, banks, every_select=True)
        .select("*", evaluate_once(mapped=values_by_dimension))
        .withColumn("valid", coalesce(is_valid, lit(False)))
        .drop("mapped")
    )
