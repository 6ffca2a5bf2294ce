"""Evaluate equations with flow markers or named functions as time series.

The notation names these functions without defining them. This module uses their standard
statistical definitions. Names are case-insensitive, and each aggregate uses its own period
(monthly unless its frequency is quarterly or yearly):

- ``flow(x)`` and ``net_inflow(x)``: x minus x one period earlier. A reference with the suffix
  ``BTFLOW`` or ``BNFLOW`` is the flow of its box.
- ``lag(x)``: x one period earlier. ``avg(x)``: the mean of x and ``lag(x)``.
- ``abs(x)``, ``round2(x)``, ``max(x, y, ...)`` and ``min(x, y, ...)``.

A function returns null if any required input is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    trim,
    upper,
    when,
)

from boxtally.functions import exact, notation
from boxtally.functions.notation import BRACKET, SCOPED_BOX, WORD_CHARACTERS
from boxtally.functions.periods import is_period_end, period_months, period_number
from boxtally.operators.terms import validate_terms
from boxtally.operators.totals import Totals

SUPPORTED_FUNCTIONS = (*exact.UNARY_OPERATIONS, "max", "min")


def evaluate_flow_equations(definitions: DataFrame, totals: Totals) -> DataFrame:
    """Evaluate each definition with a function or flow marker on its period-end dates.

    ``status`` is ``ok`` or the reason the value is null: ``malformed``, ``unknown_function`` or
    ``unknown_reference``.
    """
    flows = definitions.filter(notation.has_function_or_flow("equation")).select(
        "aggregate_name",
        "equation",
        coalesce(period_months(upper(trim("frequency"))), lit(1)).alias(
            "period_months"
        ),
        _flow_formula("equation").alias("formula"),
    )
    keys = ("aggregate_name", "period_months")
    terms = validate_terms(flows, totals.mapping, totals.groups, lit(True), keys)
    period_end_terms = totals.on_each_date(terms).filter(
        is_period_end("reporting_date", "period_months")
    )
    observation = struct(
        "ref_no",
        period_number("reporting_date", "period_months").alias("period"),
        "total",
    )
    series = (
        totals.attach(period_end_terms)
        .groupBy("aggregate_name")
        .agg(
            bool_and("known").alias("known"),
            collect_set("reporting_date").alias("dates"),
            collect_list(when(col("total").isNotNull(), observation)).alias("readings"),
        )
    )

    function_names = transform(
        notation.extract_function_names("formula"), lambda name: lower(name)
    )
    unknown_functions = array_except(function_names, lit(list(SUPPORTED_FUNCTIONS)))
    error = (
        when(~_is_well_formed("equation"), "malformed")
        .when(size(unknown_functions) > 0, "unknown_function")
        .when(~col("known"), "unknown_reference")
    )
    periods = transform(
        "dates", lambda reporting_date: period_number(reporting_date, "period_months")
    )
    values = exact.values(
        when(col("fault").isNull(), lower("formula")), "readings", periods
    )
    status = expr("coalesce(fault, if(values IS NULL, 'malformed', 'ok'))")
    return (
        flows.join(series.hint("merge"), "aggregate_name")
        .withColumn("fault", error)
        .withColumn("values", values)
        .select(
            *keys,
            status.alias("status"),
            "values",
            posexplode("dates").alias("pos", "reporting_date"),
        )
        .select(
            "aggregate_name",
            "reporting_date",
            "period_months",
            "status",
            get("values", "pos").alias("aggregate_result"),
        )
    )


def _flow_formula(equation: str) -> Column:
    """Return the formula template with flow suffixes rewritten as ``flow`` calls."""
    flow_suffix_pattern = rf"({SCOPED_BOX})[A-Za-z]*?B[TN]FLOW[A-Za-z]*+"
    return notation.to_formula_template(
        regexp_replace(equation, flow_suffix_pattern, "flow($1)")
    )


def _is_well_formed(equation: str) -> Column:
    """Check the syntax after stripping function names and replacing commas with ``)+(``."""
    without_names = regexp_replace(
        equation, rf"({BRACKET})|[{WORD_CHARACTERS}]++(?=\()", "$1"
    )
    return notation.is_well_formed(replace(without_names, lit(","), lit(")+(")))
