"""Extract and validate SQL statements from language model replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    arrays_zip,
    col,
    count,
    expr,
    least,
    posexplode,
    size,
    sort_array,
    when,
    zeroifnull,
)

from boxtally.functions import notation, sql_text
from boxtally.functions.columns import ratio
from boxtally.operators.mapping import BoxMapping, nest_mapping_rows
from boxtally.scaling import skew_safe_join

# The model drafts a mapping lookup first, then a filter on the positions.
PROMPT_STAGES = ("lookup", "filter")

# The columns of the extracted statements table.
STATEMENT_COLUMNS = (
    "reply_id",
    "pos",
    "prompt_stage",
    "prompt_version",
    "aggregate_name",
    "sql_query",
)


def _parse_statements() -> Column:
    return sql_text.statements("reply_text", col("prompt_stage"))


def extract_statements(replies: DataFrame) -> DataFrame:
    """Return one row per reply and requested aggregate, with the statement at the same index.

    ``sql_query`` is null if the reply has too few statements; extra statements are dropped. The
    reply's other columns are preserved. Supports streaming input.
    """
    passthrough_columns = [
        name
        for name in replies.columns
        if name not in ("aggregate_names", "reply_text")
    ]
    entries = arrays_zip(
        col("aggregate_names").alias("aggregate_name"),
        F.slice(_parse_statements(), 1, array_size("aggregate_names")).alias(
            "sql_query"
        ),
    )
    return (
        replies.filter(col("prompt_stage").isin(*PROMPT_STAGES))
        .select(*passthrough_columns, posexplode(entries).alias("pos", "entry"))
        .select(*passthrough_columns, "pos", "entry.*")
    )


def with_definitions(entries: DataFrame, definitions: DataFrame) -> DataFrame:
    """Add each entry's ``original_equation`` and a ``defined`` flag (null for unknown names)."""
    equations = definitions.selectExpr(
        "aggregate_name", "equation AS original_equation", "true AS defined"
    )
    return skew_safe_join(
        entries, equations, ["aggregate_name"], spread_by="reply_id", how="left"
    )


def with_lookup_results(
    lookups: DataFrame, keys: list[str], mapping: BoxMapping
) -> DataFrame:
    """Add the mapping rows that each ``sql_query`` selects as ``result``, or set its ``error``.

    The statements are never executed. Their code lists are resolved in a single join with the
    mapping, so untrusted model output is harmless and one invalid entry cannot fail the others.
    """
    statement = col("sql_query")
    error = when(statement.isNull(), "no_statement").when(
        ~sql_text.is_mapping_lookup(statement), "not_runnable"
    )
    entries = lookups.withColumn("error", error)
    lookup_results = nest_mapping_rows(
        entries.filter("error IS NULL"),
        keys,
        sql_text.extract_string_literals(statement),
        mapping,
    )
    return entries.join(lookup_results.drop("unmapped"), keys, "left")


def resolve_drafted_lookups(replies: DataFrame, mapping: BoxMapping) -> DataFrame:
    """Return each drafted lookup with its selected mapping rows as ``result``, or its ``error``."""
    keys = ["reply_id", "pos"]
    entries = extract_statements(replies.filter("prompt_stage = 'lookup'"))
    return with_lookup_results(
        entries.select(*keys, "aggregate_name", "sql_query"), keys, mapping
    )


def audit_lookup_drafts(replies: DataFrame, definitions: DataFrame) -> DataFrame:
    """Compare the box codes in each drafted lookup with those in the aggregate's equation."""
    entries = extract_statements(replies.filter("prompt_stage = 'lookup'"))
    is_comparable = expr("defined AND sql_query IS NOT NULL")
    code_columns = {
        "expected": when(is_comparable, notation.box_codes("original_equation")),
        "drafted": sql_text.extract_string_literals("sql_query"),
    }
    diff_columns = {
        "missing_boxes": sort_array(array_except("expected", "drafted")),
        "extra_boxes": sort_array(array_except("drafted", "expected")),
    }
    audit_status = expr("""
        CASE WHEN defined IS NULL THEN 'no_definition'
             WHEN sql_query IS NULL THEN 'no_statement'
             WHEN size(missing_boxes) + size(extra_boxes) = 0 THEN 'match'
             ELSE 'mismatch' END""")
    return (
        with_definitions(entries, definitions)
        .withColumns(code_columns)
        .withColumns(diff_columns)
        .select(
            "reply_id",
            "pos",
            "aggregate_name",
            audit_status.alias("verdict"),
            *diff_columns,
        )
    )


def prompt_version_scorecard(replies: DataFrame) -> DataFrame:
    """Compare requested and returned statement counts per prompt stage and version."""
    count_columns = {
        "asked": zeroifnull(array_size("aggregate_names")),
        "found": size(_parse_statements()),
    }
    return (
        replies.filter(col("prompt_stage").isin(*PROMPT_STAGES))
        .withColumns(count_columns)
        .groupBy("prompt_stage", "prompt_version")
        .agg(
            count("*").alias("replies"),
            F.sum("asked").alias("entries"),
            F.sum("found").alias("statements"),
            expr("count_if(found < asked)").alias("short_replies"),
            expr("count_if(found > asked)").alias("surplus_replies"),
            ratio(F.sum(least("asked", "found")), F.sum("asked")).alias(
                "answered_share"
            ),
        )
    )
