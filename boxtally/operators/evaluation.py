"""Evaluate equations beyond plain sums: differences, weighted sums, products and ratios.

Each reference resolves to its total. For ``+`` and ``-``, a null operand counts as 0 unless both
are null. For ``*`` and ``/``, a null operand or a zero divisor returns null. Sums are exact until
the last step, so terms that cancel return exactly 0.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from boxtally.functions import exact, notation
from boxtally.functions.columns import extract_all_matches, money_sum, ratio
from boxtally.functions.notation import WHITESPACE, NUMBER, REFERENCE
from boxtally.operators.terms import (
    extract_terms_with_factors,
    filter_computable,
    extract_reference_terms,
    extract_signed_terms,
    parse_reference,
    with_computable,
    with_formula_results,
)
from boxtally.operators.totals import TOTAL_KEYS, Totals
from boxtally.scaling import checkpoint_to_shared_folder

_SIGNED_REFERENCE_PATTERN = rf"(?:-{WHITESPACE})?+{REFERENCE}"
_SUM_PATTERN = rf"\({WHITESPACE}{_SIGNED_REFERENCE_PATTERN}{WHITESPACE}(?:[-+]{WHITESPACE}{REFERENCE}{WHITESPACE})*+\)"
_FACTOR_PATTERN = rf"(?:{REFERENCE}|{NUMBER}|{_SUM_PATTERN})"
_PRODUCT_CHAIN_PATTERN = rf"^{WHITESPACE}{_FACTOR_PATTERN}{WHITESPACE}(?:[*/]{WHITESPACE}{_FACTOR_PATTERN}{WHITESPACE})++\z"


def sum_signed_terms(terms: DataFrame, totals: Totals, *extra_keys: str) -> DataFrame:
    """Return the exact sum of ``extract_signed_terms`` rows per aggregate and date."""
    return (
        totals.attach(terms)
        .groupBy("aggregate_name", "reporting_date", *extra_keys)
        .agg(money_sum(expr("if(sign < 0, -total, total)")).alias("aggregate_result"))
    )


def signed_sum(definitions: DataFrame, totals: Totals) -> DataFrame:
    """Evaluate computable additive equations of references with at least one subtraction."""
    candidates = definitions.filter(
        notation.has_minus("equation") & notation.is_additive("equation")
    )
    is_eligible = notation.has_only_references("equation")
    differences = filter_computable(
        candidates, totals.mapping, totals.groups, is_eligible
    )
    return sum_signed_terms(extract_signed_terms(differences), totals)


def weighted_sum(definitions: DataFrame, totals: Totals) -> DataFrame:
    """Evaluate computable linear equations that contain a numeric literal."""
    candidates = definitions.filter(notation.has_number("equation"))
    is_eligible = notation.is_plain_arithmetic("equation")
    formulas = filter_computable(candidates, totals.mapping, totals.groups, is_eligible)
    return _evaluate_formulas(_with_weights(formulas).filter("linear"), totals)


def product_ratio(definitions: DataFrame, totals: Totals) -> DataFrame:
    """Evaluate computable chains of ``*`` and ``/`` with references in at least two factors.

    A factor is a reference, a number, or a single parenthesised sum or difference of references.
    """
    is_eligible = ~notation.has_function_or_flow("equation")
    candidates = definitions.filter(_is_product_chain())
    chains = filter_computable(candidates, totals.mapping, totals.groups, is_eligible)
    return _evaluate_product_chains(chains, totals)


def _is_product_chain() -> Column:
    reference_factor_count = size(
        extract_all_matches("equation", rf"{REFERENCE}|{_SUM_PATTERN}")
    )
    return col("equation").rlike(_PRODUCT_CHAIN_PATTERN) & (reference_factor_count >= 2)


def _evaluate_product_chains(chains: DataFrame, totals: Totals) -> DataFrame:
    factors = chains.select(
        "aggregate_name",
        posexplode(
            extract_all_matches("equation", rf"(?:/{WHITESPACE})?+{_FACTOR_PATTERN}")
        ).alias("pos", "text"),
    )
    terms = factors.select(
        "aggregate_name",
        "pos",
        col("text").startswith("/").alias("divides"),
        regexp_extract("text", rf"^/?{WHITESPACE}({NUMBER})", 1)
        .try_cast("double")
        .alias("number"),
        explode_outer(extract_all_matches("text", _SIGNED_REFERENCE_PATTERN)).alias(
            "reference"
        ),
    ).select("*", *parse_reference("reference"))
    signed_total = expr("if(startswith(reference, '-'), -total, total)")
    factor_values = (
        totals.attach(terms)
        .groupBy("aggregate_name", "reporting_date", "pos", "divides")
        .agg(
            coalesce(F.max("number"), F.sum(signed_total).cast("double")).alias("value")
        )
    )

    def apply_factor(acc: Column, factor: Column) -> Column:
        quotient = try_divide(acc, factor["value"])
        return when(factor["divides"], quotient).otherwise(acc * factor["value"]) + 0.0

    sorted_factors = sort_array(collect_list(struct("pos", "divides", "value")))
    return factor_values.groupBy("aggregate_name", "reporting_date").agg(
        aggregate(sorted_factors, lit(1.0), apply_factor).alias("aggregate_result")
    )


def evaluate_equations(definitions: DataFrame, totals: Totals) -> DataFrame:
    """Evaluate every definition on each date, supporting all operators and any nesting depth.

    Non-computable definitions get ``computed`` false and a null value. Sums, differences and
    product chains run entirely in the JVM. Unused routes are omitted from the query plan.
    """
    is_eligible = notation.is_plain_arithmetic("equation")
    validated = with_computable(definitions, totals.mapping, totals.groups, is_eligible)
    has_no_number = ~notation.has_number("equation")
    route = (
        when(~col("computable"), "rejected")
        .when(notation.is_summation("equation") & has_no_number, "sum")
        .when(notation.is_additive("equation") & has_no_number, "difference")
        .when(_is_product_chain(), "chain")
        .otherwise("formula")
    )
    routed = checkpoint_to_shared_folder(
        validated.select("aggregate_name", "equation", route.alias("route"))
    )
    totals = replace(
        totals,
        figures=checkpoint_to_shared_folder(
            totals.figures.select(*TOTAL_KEYS, "total")
        ),
    )
    evaluators = {
        "sum": lambda df: sum_signed_terms(
            extract_reference_terms(df, "aggregate_name").withColumn("sign", lit(1)),
            totals,
        ),
        "difference": lambda df: sum_signed_terms(extract_signed_terms(df), totals),
        "chain": lambda df: _evaluate_product_chains(df, totals),
        "formula": lambda df: _evaluate_formulas(_with_weights(df), totals),
    }
    keys = ("aggregate_name", "reporting_date")
    used_routes = {name for (name,) in routed.select("route").distinct().collect()}
    results = (
        evaluator(routed.filter(col("route") == name)).selectExpr(
            *keys, "true", "double(aggregate_result)"
        )
        for name, evaluator in evaluators.items()
        if name in used_routes
    )
    rejected = totals.on_each_date(routed.filter("route = 'rejected'")).selectExpr(
        *keys, "false AS computed", "double(NULL) AS aggregate_result"
    )
    return reduce(lambda acc, df: acc.union(df), results, rejected)


def _with_weights(definitions: DataFrame) -> DataFrame:
    """Return each equation with its ``formula`` and that formula's ``whole_weights`` fields."""
    equations = definitions.select("aggregate_name", "equation")
    weighted = with_formula_results(
        equations, exact.whole_weights("formula").alias("form")
    )
    return weighted.select(*equations.columns, "formula", "form.*")


def _evaluate_formulas(definitions: DataFrame, totals: Totals) -> DataFrame:
    """Evaluate ``_with_weights`` rows as one decimal sum if weighted, otherwise using fractions."""
    keys = ("aggregate_name", "constant", "divisor")
    terms = extract_terms_with_factors(
        definitions.filter("weights IS NOT NULL"), "weights", *keys
    )
    numerator = expr("coalesce(sum(factor * total) + coalesce(constant, 0), constant)")
    weighted_results = (
        totals.attach(terms)
        .groupBy(*keys, "reporting_date")
        .agg(ratio(numerator, col("divisor")).alias("aggregate_result"))
        .drop("constant", "divisor")
    )

    unweighted = definitions.filter("weights IS NULL")
    observation = expr("if(total IS NULL, NULL, struct(ref_no, 0 AS period, total))")
    value = exact.values("formula", "readings", lit([0]))[0]
    fraction_results = (
        totals.attach(extract_reference_terms(unweighted, "aggregate_name"))
        .groupBy("aggregate_name", "reporting_date")
        .agg(collect_list(observation).alias("readings"))
        .join(unweighted, "aggregate_name")
        .select("aggregate_name", "reporting_date", value.alias("aggregate_result"))
    )
    return weighted_results.unionByName(fraction_results)
