"""Jobs that load, amend, aggregate and validate reported positions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from boxtally.functions.columns import money_sum
from boxtally.operators import groups, ownership, positions, returns, sketches, totals
from boxtally.plans.defaults import EXTRACT_GROUPS, REPORTING_DATE
from boxtally.plans.inputs import Inputs
from boxtally.scaling import checkpoint_to_shared_folder
from boxtally.schemas import MONEY_TYPE
from boxtally.sources.warehouse import Warehouse


def load_positions(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid positions into ``accepted_positions`` and the rest into ``position_quarantine``.

    Returns row counts and total values across both tables, grouped by date and status.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir)
    screened = positions.screen_positions(
        inputs.positions, inputs.table("banks"), inputs.mapping
    )
    columns = inputs.positions.columns
    columns_by_table = {
        "accepted_positions": columns,
        "position_quarantine": [*columns, "status"],
    }
    target_table = expr(
        "if(status = 'accepted', 'accepted_positions', 'position_quarantine')"
    )
    warehouse.replace_several(
        columns_by_table,
        positions.restore_duplicates(screened),
        target_table,
        "reporting_date",
    )
    accepted, rejected = map(warehouse.read, columns_by_table)
    return (
        rejected.unionByName(accepted.withColumn("status", lit("accepted")))
        .groupBy("reporting_date", "status")
        .agg(
            count("*").alias("position_rows"),
            money_sum("position_value").alias("total_value"),
        )
    )


def merge_position_amendments(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load deduplicated positions into ``amended_positions`` and merge in the banks' amendments.

    The initial load happens only on the first run. The merge rewrites only the affected date
    partitions. Amendments that are neither upserts nor deletes go to ``amendment_quarantine``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir)
    target = positions.deduplicate_positions(inputs.positions).selectExpr(
        *inputs.positions.columns, "bigint(NULL) AS amendment_id"
    )
    if not warehouse.exists("amended_positions"):
        warehouse.replace(
            "amended_positions", target, partition_by="reporting_date", gather=False
        )

    amendments = inputs.table("position_amendments")
    invalid_amendments = amendments.filter(~positions.is_applicable_amendment())
    warehouse.replace("amendment_quarantine", invalid_amendments)
    latest_amendments = checkpoint_to_shared_folder(
        positions.get_latest_amendments(amendments)
    )
    upserts = latest_amendments.filter("change_kind = 'upsert'").select(*target.columns)
    return warehouse.merge(
        "amended_positions",
        upserts,
        ["position_id"],
        remove=latest_amendments,
        partition_by="reporting_date",
    )


def match_positions_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position to its matching boxes."""
    inputs = Inputs(spark, data_dir)
    return positions.match_positions_exact(inputs.positions, inputs.mapping)


def unmapped_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported cells that map to no box and are therefore excluded from all aggregates."""
    inputs = Inputs(spark, data_dir)
    return positions.unmapped_positions(inputs.positions, inputs.mapping)


def filter_bank_group(
    spark: SparkSession,
    data_dir: str,
    *,
    reporting_date: date = REPORTING_DATE,
    bank_groups: Sequence[str] = EXTRACT_GROUPS,
) -> DataFrame:
    """Filter positions to the given bank groups and reporting date."""
    inputs = Inputs(spark, data_dir)
    return groups.filter_bank_group(
        inputs.positions_on(reporting_date), inputs.groups, bank_groups
    )


def box_totals(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each box's total per date, for all banks and for each group, to ``box_totals``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir)
    report = totals.box_totals(inputs.positions, inputs.mapping, inputs.groups).select(
        *totals.TOTAL_KEYS,
        "position_rows",
        "bank_count",
        col("total").cast(MONEY_TYPE).alias("box_total"),
    )
    return warehouse.replace("box_totals", report, partition_by="reporting_date")


def form_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the reporting forms across all banks per date, with row and table subtotals."""
    inputs = Inputs(spark, data_dir)
    return returns.form_rollup(inputs.positions, inputs.mapping)


def missing_returns(
    spark: SparkSession, data_dir: str, *, months_back: int = 3
) -> DataFrame:
    """Find banks that filed a form ``months_back`` months earlier but not for the reporting date.

    Missing returns cause aggregates to be understated.
    """
    inputs = Inputs(spark, data_dir)
    return returns.missing_returns(inputs.positions, inputs.mapping, months_back)


def top_box_contributors(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Rank the top contributing banks per box and date for pre-publication disclosure checks."""
    inputs = Inputs(spark, data_dir)
    return returns.top_box_contributors(inputs.positions, inputs.mapping, places)


def position_outliers(
    spark: SparkSession, data_dir: str, *, min_dates: int = 6, deviations: int = 10
) -> DataFrame:
    """Detect outliers, such as unit errors, in each bank's history of box totals."""
    inputs = Inputs(spark, data_dir)
    return returns.position_outliers(
        inputs.positions, inputs.mapping, min_dates, deviations
    )


def approx_box_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of amounts per box, as plausibility bounds for new returns."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_box_quantiles(inputs.positions, inputs.mapping)


def consolidate_bank_ownership(
    spark: SparkSession, data_dir: str, *, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Traverse the ownership hierarchy and compute box totals per ultimate parent."""
    inputs = Inputs(spark, data_dir)
    return ownership.consolidate_bank_ownership(
        inputs.table("banks"), inputs.positions_on(reporting_date), inputs.mapping
    )
