"""Test behaviour that matters on a cluster: query plans, skew handling and the shared directory."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from boxtally.jobs import JOBS
from boxtally.operators import summation
from boxtally.operators.groups import BankGroups, filter_bank_group
from boxtally.operators.ownership import resolve_ultimate_owners
from boxtally.plans.inputs import Inputs
from boxtally.scaling import BROADCAST_LIMIT_SETTING, get_shared_folder, skew_safe_join
from tests.sql_checks import assert_same_rows
from tests.tables import DAY


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_sum_positions_scans_positions_once_and_does_not_shuffle_terms(
    spark, edge_dir, plan_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = Inputs(spark, edge_dir)
    plan = plan_of(summation.sum_positions(inputs.definitions, inputs.totals([DAY])))
    [scan] = [line for line in plan.splitlines() if "bank_positions.parquet" in line]
    assert "EqualTo(reporting_date,2024-09-01)" in scan
    assert "received_at" not in scan and "description" not in plan
    post_explode_plan = plan[: plan.index("Generate posexplode")]
    assert "Exchange" not in post_explode_plan
    assert re.findall(r"SortMergeJoin \[(\w+)", plan) == ["bank"]


@pytest.mark.parametrize(
    "name",
    [
        "aggregate_changes",
        "aggregate_revisions",
        "compare_match_modes",
        "double_counted_references",
        "evaluate_stored_scripts",
        "missing_returns",
        "product_ratio",
        "signed_sum",
        "suggest_box_corrections",
        "validate_equations",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, edge_dir, plan_of, name):
    assert not re.findall(
        "Cartesian|NestedLoop|Python", plan_of(JOBS[name](spark, edge_dir))
    )


def test_top_contributors_limit_is_applied_before_shuffle(spark, edge_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(JOBS["top_box_contributors"](spark, edge_dir)),
    )


def test_terms_are_not_sorted_or_shuffled_after_sketch_join(spark, edge_dir, plan_of):
    plan = plan_of(JOBS["approx_contributor_counts"](spark, edge_dir))
    post_join_plan = plan[: plan.index("BroadcastHashJoin")]
    assert "hll_union_agg" in post_join_plan
    assert not re.findall("Sort|Exchange|ObjectHashAggregate", post_join_plan)


def test_aggregate_revisions_bounds_partition_size(
    spark, edge_dir, plan_of, monkeypatch
):
    def get_num_partitions(plan):
        return int(re.search(r"\(aggregate_name#\d+, (\d+)\), REPARTITION", plan)[1])

    plan = plan_of(JOBS["aggregate_revisions"](spark, edge_dir))
    assert not re.findall(
        r"Aggregate\(keys=\[(position_id#\w+|box_code[^\]]* bank#\d+)\]", plan
    )
    monkeypatch.setattr(summation, "_DATED_TERMS_PER_TASK", 1)
    assert get_num_partitions(
        plan_of(JOBS["aggregate_revisions"](spark, edge_dir))
    ) > get_num_partitions(plan)


def test_date_filter_prunes_position_partitions(spark, edge_dir, tmp_path, plan_of):
    source_inputs = Inputs(spark, edge_dir)
    source_inputs.positions.write.partitionBy("reporting_date").parquet(
        f"{tmp_path}/bank_positions.parquet"
    )
    pruned_df = Inputs(spark, str(tmp_path)).positions_on(date(2024, 6, 1))
    assert re.search(r"PartitionFilters: \[[^\]]*2024-06-01", plan_of(pruned_df))
    assert_same_rows(
        pruned_df.toArrow(), source_inputs.positions_on(date(2024, 6, 1)).toArrow()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_preserves_rows(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings({BROADCAST_LIMIT_SETTING: "0"})
    skewed_df = spark.range(8000).selectExpr(
        "if(id < 7000, 0, nullif(id % 10, 9)) AS key", "id"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew_safe_join(skewed_df, lookup_df, ["key"], "id", how)
    assert_same_rows(
        joined_df.toArrow(), skewed_df.join(lookup_df, "key", how).toArrow()
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 4000
    )


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_handles_skewed_bank_box_and_owner_keys_without_broadcasts(
    spark, edge_dir, settings
):
    def get_max_partition_rows(df):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings({BROADCAST_LIMIT_SETTING: "0"})
    ids_df = spark.range(8000)
    groups = BankGroups(spark.sql("SELECT 'G' AS bank_group, 'BIG' AS bank"))
    filtered_df = filter_bank_group(
        ids_df.selectExpr("id", "if(id > 0, 'BIG', '') bank"), groups, ["G"]
    )
    assert filtered_df.count() == 7999 and get_max_partition_rows(filtered_df) < 4000
    terms_df = ids_df.selectExpr(
        "id", "if(id > 0, 'A', '') AS box_code", "string(NULL) AS bank_group"
    )
    assert (
        get_max_partition_rows(Inputs(spark, edge_dir).totals([DAY]).attach(terms_df))
        < 4000
    )
    banks_df = ids_df.selectExpr(
        "string(id) AS bank", "if(id > 0, '0', NULL) AS parent_bank"
    )
    assert resolve_ultimate_owners(banks_df).groupBy("top_bank").count().collect() == [
        ("0", 8000)
    ]
