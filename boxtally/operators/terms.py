"""Parse equations into term tables: one row per reference, with its bank group and box.

Input definitions are partitioned by name. These transformations preserve that partitioning, so a
downstream aggregation by name needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from boxtally.functions import exact, notation
from boxtally.functions.columns import extract_all_matches
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping
from boxtally.scaling import checkpoint_to_shared_folder, skew_safe_join


def parse_reference(reference_col: str) -> list[Column]:
    """Parse a reference string into ``bank_group`` and ``box_code`` columns."""
    return [
        notation.reference_group(reference_col).alias("bank_group"),
        notation.extract_reference_box(reference_col).alias("box_code"),
    ]


def extract_reference_terms(definitions: DataFrame, *keep: str) -> DataFrame:
    """Explode each ``equation`` into references indexed by ``ref_no``, with ``keep`` columns."""
    references = posexplode(notation.references("equation")).alias(
        "ref_no", "reference"
    )
    return definitions.select(*keep, references).select(
        *keep, "ref_no", *parse_reference("reference")
    )


def validate_terms(
    definitions: DataFrame,
    mapping: BoxMapping,
    groups: BankGroups,
    is_eligible: Column,
    keep: Sequence[str] = ("aggregate_name",),
) -> DataFrame:
    """Extract terms with a ``known`` flag, true if the box is mapped and the group exists.

    A definition that fails ``is_eligible`` produces a single row with ``known`` set to false.
    """
    references = when(is_eligible, notation.references("equation"))
    known_boxes = mapping.codes().withColumn("box_known", lit(True))
    known_groups = groups.names().withColumn("group_known", lit(True))
    is_known = expr(
        "coalesce(box_known AND (bank_group IS NULL OR group_known), false)"
    )
    return (
        definitions.select(
            *keep, posexplode_outer(references).alias("ref_no", "reference")
        )
        .select(*keep, "ref_no", *parse_reference("reference"))
        .join(mapping.lookup(known_boxes), "box_code", "left")
        .join(groups.lookup(known_groups), "bank_group", "left")
        .select(*keep, "ref_no", "bank_group", "box_code", is_known.alias("known"))
    )


def with_computable(
    definitions: DataFrame, mapping: BoxMapping, groups: BankGroups, is_eligible: Column
) -> DataFrame:
    """Add ``computable``, true if ``is_eligible`` holds and all boxes and groups used exist."""
    computable_flags = (
        validate_terms(definitions, mapping, groups, is_eligible)
        .groupBy("aggregate_name")
        .agg(bool_and("known").alias("computable"))
    )
    # Both sides are partitioned by name, so a sort-merge join needs no shuffle.
    return definitions.join(computable_flags.hint("merge"), "aggregate_name")


def filter_computable(
    definitions: DataFrame, mapping: BoxMapping, groups: BankGroups, is_eligible: Column
) -> DataFrame:
    """Return the definitions that ``with_computable`` flags as computable."""
    flagged = with_computable(definitions, mapping, groups, is_eligible)
    return flagged.filter("computable").drop("computable")


def extract_plain_sum_terms(
    definitions: DataFrame,
    mapping: BoxMapping,
    groups: BankGroups,
    keep: Sequence[str] = ("aggregate_name",),
) -> DataFrame:
    """Extract the terms of every *plain sum*: a computable summation without numeric literals.

    The first ``keep`` column is the definition's key. ``names_group`` indicates whether any term
    of the sum is restricted to a bank group.
    """
    summations = definitions.filter(notation.is_summation("equation"))
    terms = validate_terms(
        summations, mapping, groups, notation.has_only_references("equation"), keep
    )
    definition_window = Window.partitionBy(keep[0])
    flags = {
        "known": bool_and("known").over(definition_window),
        "names_group": count("bank_group").over(definition_window) > 0,
    }
    return terms.withColumns(flags).filter("known").drop("known")


def extract_signed_terms(definitions: DataFrame, *keep: str) -> DataFrame:
    """Extract each term and its ``sign`` from well-formed equations of references, ``+`` and ``-``.

    A term is negative if an odd number of minus signs apply to it: its own and those of its
    enclosing parentheses. Running counts over the tokens track these at any nesting depth.
    """
    pattern = rf"(?:-{notation.WHITESPACE})?+(?:\(|{notation.SCOPED_BOX})|\)"
    tokens = definitions.select(
        "aggregate_name",
        *keep,
        posexplode(extract_all_matches("equation", pattern)).alias("pos", "mark"),
    )
    token = col("mark")
    is_open = token.endswith("(")
    is_close = token == ")"
    is_negated = token.startswith("-")
    running_window = Window.partitionBy("aggregate_name").orderBy("pos")
    depth = count_if(is_open).over(running_window) - count_if(is_close).over(
        running_window
    )

    # Within a nesting level, each closing parenthesis directly follows its matching opening one.
    level_window = Window.partitionBy("aggregate_name", "level").orderBy("pos")
    flips_sign = when(is_close, lag(is_negated).over(level_window)).otherwise(
        is_open & is_negated
    )
    negation_count = count_if("flips").over(running_window) + is_negated.cast("int")
    return (
        tokens.withColumn("level", when(is_open, depth).when(is_close, depth + 1))
        .withColumn("flips", flips_sign)
        .withColumn("sign", when(negation_count % 2 == 0, 1).otherwise(-1))
        .filter(token.endswith("]"))
        .select("aggregate_name", *keep, "pos", *parse_reference("mark"), "sign")
    )


def extract_terms_with_factors(
    definitions: DataFrame, factors_col: str, *keep: str
) -> DataFrame:
    """Extract reference terms, each with its ``factor`` from the array column ``factors_col``."""
    pairs = arrays_zip(
        notation.references("equation").alias("text"), col(factors_col).alias("factor")
    )
    return definitions.select(*keep, posexplode(pairs).alias("ref_no", "term")).select(
        *keep, "ref_no", *parse_reference("term.text"), "term.factor"
    )


def with_formula_results(definitions: DataFrame, result_expr: Column) -> DataFrame:
    """Add ``formula`` and the aliased ``result_expr``, evaluated once per distinct formula."""
    with_formula = checkpoint_to_shared_folder(
        definitions.withColumn("formula", notation.to_formula_template("equation"))
    )
    results = with_formula.select("formula").distinct().select("formula", result_expr)
    return skew_safe_join(
        with_formula, results, ["formula"], spread_by="aggregate_name"
    )


def linear_terms(definitions: DataFrame) -> DataFrame:
    """Return the terms of every linear equation, folding signs and constants into coefficients.

    An equation is linear if no product has references on both sides and no divisor has any.
    """
    arithmetic = definitions.filter(notation.is_plain_arithmetic("equation"))
    arithmetic = checkpoint_to_shared_folder(
        arithmetic.select("aggregate_name", "equation")
    )
    is_additive = notation.is_additive("equation")
    additive_terms = extract_signed_terms(arithmetic.filter(is_additive)).selectExpr(
        "aggregate_name",
        "row_number() OVER (PARTITION BY aggregate_name ORDER BY pos) - 1 AS ref_no",
        "bank_group",
        "box_code",
        "double(sign) AS factor",
    )
    coefficients = exact.coefficients("formula").alias("coefficients")
    non_additive = with_formula_results(arithmetic.filter(~is_additive), coefficients)
    return (
        extract_terms_with_factors(non_additive, "coefficients", "aggregate_name")
        .unionByName(additive_terms)
        .withColumnRenamed("factor", "coefficient")
    )
