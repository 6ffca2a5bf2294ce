"""Validate aggregate definitions and suggest corrections for unmapped box codes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_union,
    col,
    concat,
    count,
    explode,
    flatten,
    inline,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    size,
    struct,
    transform,
    translate,
)

from boxtally.functions import notation
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping, extract_referenced_boxes


def validate_equations(
    definitions: DataFrame, mapping: BoxMapping, groups: BankGroups
) -> DataFrame:
    """Return one row per definition, ``issue`` and ``detail``, omitting computable definitions."""

    def build_issues(issue: str, details: Column) -> Column:
        return transform(
            details,
            lambda detail: struct(lit(issue).alias("issue"), detail.alias("detail")),
        )

    def emit_blank_detail_if(condition: Column) -> Column:
        return array_repeat(lit(""), condition.cast("int"))

    def build_allowlist(issue: str, valid_names: DataFrame) -> DataFrame:
        return valid_names.toDF("detail").withColumn("issue", lit(issue))

    is_blank = notation.is_blank("equation")
    function_names = notation.extract_function_names("equation")
    is_malformed = (
        ~is_blank & ~notation.is_well_formed("equation") & (size(function_names) == 0)
    )
    # Emit a candidate issue for every box and group; the anti joins below drop those that exist.
    candidate_issues = concat(
        build_issues("empty_equation", emit_blank_detail_if(is_blank)),
        build_issues(
            "unsupported_function",
            array_union(function_names, notation.extract_flow_markers("equation")),
        ),
        build_issues("malformed", emit_blank_detail_if(is_malformed)),
        build_issues("unmapped_box", array_distinct(notation.box_codes("equation"))),
        build_issues("unknown_bank_group", notation.bank_groups("equation")),
    )
    join_keys = ["issue", "detail"]
    return (
        definitions.select("aggregate_name", inline(candidate_issues))
        .join(
            mapping.lookup(build_allowlist("unmapped_box", mapping.codes())),
            join_keys,
            "left_anti",
        )
        .join(
            groups.lookup(build_allowlist("unknown_bank_group", groups.names())),
            join_keys,
            "left_anti",
        )
        .select("aggregate_name", *join_keys)
    )


def suggest_box_corrections(
    definitions: DataFrame, mapping: BoxMapping, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest mapped code for each unmapped one by edit distance, ignoring ASCII case.

    Uses symmetric delete matching: two codes within ``max_distance`` share a variant with at most
    that many characters deleted from each. Joining on variants finds every such pair without a
    cross join.
    """
    unmapped = (
        extract_referenced_boxes(definitions)
        .join(mapping.lookup(mapping.codes()), "box_code", "left_anti")
        .groupBy("box_code")
        .agg(count("*").alias("aggregates"))
    )
    max_code_length = mapping.rows.agg(F.max(length("box_code"))).scalar()
    eligible_codes = unmapped.filter(
        length("box_code") <= max_code_length + max_distance
    )
    candidates = _generate_deletion_variants(
        mapping.codes().toDF("suggestion"), "suggestion", max_distance
    )
    distance = levenshtein(_fold_case("box_code"), _fold_case("suggestion"))
    best_matches = (
        _generate_deletion_variants(eligible_codes, "box_code", max_distance)
        .join(candidates, "remainder")
        .withColumn("distance", distance)
        .filter(col("distance") <= max_distance)
        .groupBy("box_code")
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
    )
    return unmapped.join(best_matches, "box_code", "left").select(
        "box_code", "aggregates", "best.suggestion", "best.distance"
    )


def _fold_case(code_col: str) -> Column:
    return translate(code_col, string.ascii_lowercase, string.ascii_uppercase)


def _generate_deletion_variants(
    codes: DataFrame, code_col: str, max_deletions: int
) -> DataFrame:
    """Explode each code into distinct ``remainder`` variants, up to ``max_deletions`` shorter."""

    def delete_at_most_one_char(text: Column) -> Column:
        return transform(
            sequence(lit(1), length(text) + 1),
            lambda pos: overlay(text, lit(""), pos, 1),
        )

    variants = array(_fold_case(code_col))
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, delete_at_most_one_char)))
    return codes.select(code_col, explode(variants).alias("remainder"))
