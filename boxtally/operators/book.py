"""Audit aggregate definitions for box usage, double counting and duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    sha2,
    sort_array,
    struct,
    to_json,
)

from boxtally.functions import notation
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping
from boxtally.scaling import (
    broadcast_if_fits,
    checkpoint_to_shared_folder,
    skew_safe_join,
)


def summarize_box_usage(
    definitions: DataFrame, positions: DataFrame, mapping: BoxMapping
) -> DataFrame:
    """Return mapping, aggregate and position counts for every mapped or referenced box code."""

    def count_by_box(alias: str, df: DataFrame) -> DataFrame:
        return df.groupBy("box_code").agg(count("*").alias(alias))

    reference_counts = (
        definitions.select(
            "aggregate_name", explode(notation.box_codes("equation")).alias("box_code")
        )
        .groupBy("aggregate_name", "box_code")
        .count()
        .groupBy("box_code")
        .agg(count("*").alias("aggregates"), F.sum("count").alias("mentions"))
    )
    count_dfs = [
        count_by_box("mapping_rows", mapping.rows.filter("box_code IS NOT NULL")),
        count_by_box("cells", mapping.cells()),
        count_by_box(
            "overlapping_boxes", mapping.overlaps().filter("box_code != other_box")
        ),
        reference_counts,
        count_by_box("position_rows", mapping.tag(positions)),
    ]
    return reduce(
        lambda left, right: left.join(right, "box_code", "full"), count_dfs
    ).fillna(0)


def double_counted_references(
    terms: DataFrame, mapping: BoxMapping, groups: BankGroups
) -> DataFrame:
    """Return the pairs of terms in an aggregate whose boxes share a cell and whose banks overlap.

    Each term is joined only to boxes that overlap its own, so unrelated terms are never paired.
    """
    box_overlaps = checkpoint_to_shared_folder(
        mapping.overlaps().toDF("first_box", "second_box", "shared_cells")
    )
    terms = checkpoint_to_shared_folder(terms)
    first_terms = (
        terms.join(
            groups.lookup(groups.overlaps(), copies=groups.size), "bank_group", "left"
        )
        .withColumnsRenamed({"ref_no": "first_ref", "box_code": "first_box"})
        .join(broadcast_if_fits(box_overlaps, box_overlaps.count()), "first_box")
    )
    second_terms = terms.selectExpr(
        "aggregate_name",
        "ref_no AS second_ref",
        "box_code AS second_box",
        "bank_group AS other_group",
    )
    return (
        first_terms.join(second_terms, ["aggregate_name", "second_box"])
        .filter("first_ref < second_ref")
        .filter(
            "bank_group IS NULL OR other_group IS NULL "
            "OR array_contains(shares_banks_with, other_group)"
        )
        .select(
            "aggregate_name",
            "first_ref",
            "second_ref",
            "first_box",
            "second_box",
            "shared_cells",
        )
    )


def find_equivalent_aggregates(terms: DataFrame) -> DataFrame:
    """Return aggregates that share the same multiset of terms. The minimum name is canonical."""
    sorted_terms = sort_array(collect_list(struct("box_code", "bank_group")))
    fingerprints = checkpoint_to_shared_folder(
        terms.groupBy("aggregate_name").agg(
            sha2(to_json(sorted_terms), 256).alias("fingerprint"),
            count("*").alias("reference_count"),
        )
    )
    duplicate_groups = (
        fingerprints.groupBy("fingerprint")
        .agg(
            F.min("aggregate_name").alias("canonical_name"),
            count("*").alias("class_size"),
        )
        .filter("class_size > 1")
    )
    return skew_safe_join(
        fingerprints, duplicate_groups, ["fingerprint"], spread_by="aggregate_name"
    ).select("aggregate_name", "canonical_name", "class_size", "reference_count")
