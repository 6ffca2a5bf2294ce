"""Jobs that compute the values of aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from boxtally.functions.periods import flash_cutoff
from boxtally.operators import (
    adjustments,
    columnwise,
    definitions,
    evaluation,
    flows,
    requests,
    sketches,
    summation,
)
from boxtally.operators.totals import filter_reporting_date
from boxtally.plans.defaults import FLASH_DAYS, LISTED_BANKS, REPORTING_DATE
from boxtally.plans.inputs import Inputs
from boxtally.scaling import checkpoint_to_shared_folder
from boxtally.schemas import MONEY_TYPE
from boxtally.sources.uploads import parse_upload_records
from boxtally.sources.warehouse import Warehouse


def sum_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    reporting_date: date = REPORTING_DATE,
    names: Sequence[str] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute every summation for one date and write it to ``summation_results`` (the main job).

    With ``names``, only those aggregates are upserted and the date's other results are preserved.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir)
    totals = inputs.totals([reporting_date])
    table = "summation_results"
    if names is None:
        results = summation.sum_positions(inputs.definitions, totals)
        return warehouse.replace_partitions(
            table, results, "reporting_date", totals.dates
        )
    results = summation.sum_positions(
        definitions.filter_by_name(inputs.definitions, names), totals
    )
    merge_keys = ["aggregate_name", "reporting_date"]
    merged = warehouse.merge(table, results, merge_keys, partition_by="reporting_date")
    return definitions.filter_by_name(
        filter_reporting_date(merged, reporting_date), names
    )


def sum_positions_columnwise(
    spark: SparkSession, data_dir: str, *, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Compute every plain sum as its generated script would, matching dimensions independently."""
    inputs = Inputs(spark, data_dir)
    sums = columnwise.sum_positions_columnwise(
        inputs.sum_terms(),
        inputs.positions_on(reporting_date),
        inputs.mapping,
        inputs.groups,
    )
    date_literal = lit(reporting_date).alias("reporting_date")
    return sums.select(
        "aggregate_name", date_literal, "matched_rows", "aggregate_result"
    )


def match_positions_columnwise(
    spark: SparkSession, data_dir: str, *, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Return the reported cells each sum's generated script selects, with row counts and totals."""
    inputs = Inputs(spark, data_dir)
    cells = columnwise.match_positions_columnwise(
        inputs.sum_terms(),
        inputs.positions_on(reporting_date),
        inputs.mapping,
        inputs.groups,
    )
    total_value = col("total").cast(MONEY_TYPE).alias("total_value")
    return cells.select("aggregate_name", "cell.*", "position_rows", total_value)


def compare_match_modes(
    spark: SparkSession, data_dir: str, *, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Report each sum's error under the generated script's column-wise filter, split by cause."""
    inputs = Inputs(spark, data_dir)
    positions = inputs.positions_on(reporting_date)
    return columnwise.compare_match_modes(inputs.sum_terms(), positions, inputs.mapping)


def signed_sum(
    spark: SparkSession, data_dir: str, *, dates: Sequence[date] | None = None
) -> DataFrame:
    """Compute aggregates that subtract boxes, for ``dates`` (default: all)."""
    inputs = Inputs(spark, data_dir)
    return evaluation.signed_sum(inputs.definitions, inputs.totals(dates))


def weighted_sum(
    spark: SparkSession, data_dir: str, *, dates: Sequence[date] | None = None
) -> DataFrame:
    """Compute linear aggregates that scale boxes by constants, for ``dates`` (default: all)."""
    inputs = Inputs(spark, data_dir)
    return evaluation.weighted_sum(inputs.definitions, inputs.totals(dates))


def product_ratio(
    spark: SparkSession, data_dir: str, *, dates: Sequence[date] | None = None
) -> DataFrame:
    """Compute aggregates that multiply or divide boxes, for ``dates`` (default: all)."""
    inputs = Inputs(spark, data_dir)
    return evaluation.product_ratio(inputs.definitions, inputs.totals(dates))


def evaluate_equations(
    spark: SparkSession, data_dir: str, *, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Evaluate all equations for one date, supporting mixed operators and any nesting depth."""
    inputs = Inputs(spark, data_dir)
    return evaluation.evaluate_equations(
        inputs.definitions, inputs.totals([reporting_date])
    )


def evaluate_flow_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time series for aggregates with flow markers or named functions."""
    inputs = Inputs(spark, data_dir)
    return flows.evaluate_flow_equations(inputs.definitions, inputs.totals())


def serve_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every request for an aggregate on a date, for all banks or a list of banks."""
    inputs = Inputs(spark, data_dir)
    return requests.serve_run_requests(
        inputs.table("run_requests"),
        inputs.definitions,
        inputs.positions,
        inputs.mapping,
        inputs.groups,
    )


def bank_group_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    reporting_date: date = REPORTING_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute every unrestricted sum per bank group and write it to ``bank_group_aggregates``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir)
    report = summation.bank_group_aggregates(
        inputs.sum_terms(), inputs.totals([reporting_date])
    )
    return warehouse.replace_partitions(
        "bank_group_aggregates", report, "reporting_date", [reporting_date]
    )


def aggregate_history(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Sequence[date] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill every sum's time series into ``aggregate_history``, or overwrite only ``dates``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir)
    totals = inputs.totals(dates)
    series = summation.aggregate_history(inputs.sum_terms(), totals)
    return warehouse.replace_partitions(
        "aggregate_history", series, "reporting_date", totals.dates
    )


def aggregate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sum's change and growth at its own frequency: monthly, quarterly or annual."""
    inputs = Inputs(spark, data_dir)
    return summation.aggregate_changes(inputs.sum_terms("frequency"), inputs.totals())


def transaction_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sum's change over its period into breaks, revaluations and true transactions."""
    inputs = Inputs(spark, data_dir)
    period_adjustments = adjustments.aggregate_adjustments_by_period(
        inputs.table("flow_adjustments"), inputs.groups
    )
    changes = aggregate_changes(spark, data_dir)
    return adjustments.transaction_flows(
        changes, inputs.sum_terms("frequency"), period_adjustments
    )


def flash_versus_final(
    spark: SparkSession,
    data_dir: str,
    *,
    reporting_date: date = REPORTING_DATE,
    flash_days: int = FLASH_DAYS,
) -> DataFrame:
    """Compare each sum's flash estimate to its final value, which includes late-arriving data."""
    inputs = Inputs(spark, data_dir)
    cutoff = flash_cutoff(reporting_date, flash_days)
    return summation.flash_versus_final(
        inputs.sum_terms(),
        inputs.positions,
        inputs.mapping,
        inputs.groups,
        reporting_date,
        cutoff,
    )


def aggregate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published sums changed by bank amendments, with the revision amounts."""
    inputs = Inputs(spark, data_dir)
    amendments = inputs.table("position_amendments")
    return summation.aggregate_revisions(
        inputs.sum_terms(), inputs.positions, amendments, inputs.mapping, inputs.groups
    )


def aggregate_breakdown(
    spark: SparkSession, data_dir: str, *, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Break down every sum into the contributions of its terms."""
    inputs = Inputs(spark, data_dir)
    totals = inputs.totals([reporting_date])
    return summation.aggregate_breakdown(inputs.sum_terms(), totals).drop(
        "reporting_date"
    )


def listed_bank_contributions(
    spark: SparkSession,
    data_dir: str,
    *,
    reporting_date: date = REPORTING_DATE,
    banks: Sequence[str] = LISTED_BANKS,
) -> DataFrame:
    """Compute every sum for each bank in ``banks``, with that bank's share of the total."""
    inputs = Inputs(spark, data_dir)
    return summation.listed_bank_contributions(
        inputs.sum_terms(),
        inputs.positions,
        inputs.mapping,
        inputs.groups,
        reporting_date,
        banks,
    )


def approx_contributor_counts(
    spark: SparkSession, data_dir: str, *, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Estimate distinct banks per sum, to identify results with too few contributors to publish."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_contributor_counts(
        inputs.sum_terms(),
        inputs.positions,
        inputs.mapping,
        inputs.groups,
        reporting_date,
    )


def refresh_changed_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    reporting_date: date = REPORTING_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Incrementally refresh ``summation_values`` from uploads, computing only new or changed sums.

    The first run for a date loads its partition from the current definitions. Aggregates whose
    uploaded equation is not a plain sum are deleted. ``recomputed`` flags values from an upload.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir)
    totals = inputs.totals([reporting_date])
    totals = replace(totals, figures=checkpoint_to_shared_folder(totals.figures))
    table = "summation_values"
    merge_keys = ["aggregate_name", "reporting_date"]
    date_filter = col("reporting_date") == reporting_date

    def compute_values(equations: DataFrame, recomputed: bool) -> DataFrame:
        sums = (
            summation.sum_positions(equations, totals)
            .filter("computed")
            .join(equations, "aggregate_name")
        )
        return sums.select(
            *merge_keys,
            "equation",
            "aggregate_result",
            lit(recomputed).alias("recomputed"),
        )

    if not warehouse.has_partition(table, reporting_date):
        initial_values = compute_values(inputs.definitions, recomputed=False)
        warehouse.replace_partitions(
            table, initial_values, "reporting_date", totals.dates
        )
    latest_uploads = definitions.get_latest_uploads(
        parse_upload_records(inputs.table("equation_files"))
    )
    existing_values = warehouse.read(table).filter(date_filter)
    changed_definitions = checkpoint_to_shared_folder(
        latest_uploads.join(
            existing_values, ["aggregate_name", "equation"], "left_anti"
        )
    )
    refreshed = warehouse.merge(
        table,
        compute_values(changed_definitions, recomputed=True),
        merge_keys,
        remove=totals.on_each_date(changed_definitions),
        partition_by="reporting_date",
    )
    return refreshed.filter(date_filter).drop("reporting_date")
