"""Tests for column-wise matching with many bank groups and group combinations."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from boxtally import scaling
from boxtally.operators.columnwise import build_columnwise_filters
from boxtally.operators.mapping import BoxMapping
from boxtally.plans import aggregates, aggregates_sql
from boxtally.schemas import DIMENSIONS
from tests.sql_checks import assert_same_rows, run_sql
from tests.tables import (
    make_box_mapping_rows,
    make_equation_rows,
    position,
    write_tables,
)


def write_group_sets(data_dir, group_sets):
    """For each group set, write one sum referencing its groups and one bank belonging to them."""
    groups_by_name = {f"N{i}": groups for i, groups in enumerate(group_sets)}
    equations = {
        name: "+".join(f"[B.G{group}][BX.A]" for group in groups_by_name[name])
        for name in groups_by_name
    }
    return write_tables(
        data_dir,
        equations=make_equation_rows(equations),
        box_mapping=make_box_mapping_rows("A"),
        bank_group_members=[
            {"bank_group": f"G{group}", "bank": name}
            for name in groups_by_name
            for group in groups_by_name[name]
        ],
        bank_positions=[
            position(i, "A", i, bank=name) for i, name in enumerate(groups_by_name)
        ],
    )


@pytest.fixture
def all_combinations(tmp_path, settings):
    settings(
        {
            scaling.BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    settings({"spark.sql.shuffle.partitions": "32"})
    return write_group_sets(
        tmp_path,
        [
            [group for group in range(10) if mask >> group & 1]
            for mask in range(1, 1024)
        ],
    )


def test_many_to_many_join_distributes_skewed_key_and_preserves_pairs(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    left_df = spark.range(8000).selectExpr(
        "if(id < 7000, 0, nullif(id % 10, 9)) AS key", "id"
    )
    right_df = spark.range(12).selectExpr("nullif(id % 6, 5) AS key", "id AS other")
    joined_df = scaling.many_to_many_join(left_df, right_df, ["key"], "id")
    assert_same_rows(joined_df.toArrow(), left_df.join(right_df, "key").toArrow())
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 8000
    )


def test_sums_do_not_shuffle_group_sets_per_membership(
    spark, all_combinations, shuffled_mb
):
    result = aggregates.sum_positions_columnwise(spark, all_combinations).toArrow()
    assert shuffled_mb() < 2.5
    assert_same_rows(
        result, run_sql(aggregates_sql.SUM_POSITIONS_COLUMNWISE, all_combinations)
    )


def test_matches_do_not_shuffle_group_sets_per_membership(
    spark, all_combinations, shuffled_mb
):
    result = aggregates.match_positions_columnwise(spark, all_combinations).toArrow()
    assert shuffled_mb() < 2.5
    assert_same_rows(
        result, run_sql(aggregates_sql.MATCH_POSITIONS_COLUMNWISE, all_combinations)
    )


def test_matching_distinguishes_more_than_64_groups(spark, tmp_path):
    input_dir = write_group_sets(
        tmp_path, [{group, (group + 63) % 70} for group in range(70)]
    )
    assert_same_rows(
        aggregates.match_positions_columnwise(spark, input_dir).toArrow(),
        run_sql(aggregates_sql.MATCH_POSITIONS_COLUMNWISE, input_dir),
    )


def test_grouping_terms_does_not_shuffle_cells(spark, settings, shuffled_mb):
    dimension_exprs = (
        f"if(id % 7 = 0, NULL, md5(id || '{name}')) AS {name}" for name in DIMENSIONS
    )
    mapping = BoxMapping(
        spark.range(400).selectExpr("string(id % 300) AS box_code", *dimension_exprs)
    )
    terms_df = spark.range(20_000).selectExpr(
        "string(id DIV 4) AS aggregate_name",
        "string(pmod(hash(id), 310)) AS box_code",
        "string(nullif(id % 3, 0)) AS bank_group",
    )

    def collect_filter_hashes():
        filter_hash = xxhash64(
            "bank_groups", expr("transform(admitted, one -> sort_array(one))")
        )
        return dict(
            build_columnwise_filters(terms_df, mapping)
            .select("aggregate_name", filter_hash)
            .collect()
        )

    hashes = collect_filter_hashes()
    assert shuffled_mb() < 2
    settings({scaling.BROADCAST_LIMIT_SETTING: "0"})
    assert len(hashes) == 5000
    assert hashes == collect_filter_hashes()
