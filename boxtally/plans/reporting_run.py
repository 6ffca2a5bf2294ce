"""Reporting pipeline: route and validate equations, then compute and store results by date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from boxtally.functions import notation
from boxtally.functions.columns import date_array, utc_now
from boxtally.operators.evaluation import sum_signed_terms
from boxtally.operators.terms import extract_signed_terms, with_computable
from boxtally.plans.defaults import QUARTER
from boxtally.plans.inputs import Inputs
from boxtally.scaling import checkpoint_to_shared_folder
from boxtally.sources.warehouse import Warehouse

RESULTS_TABLE = "reporting_results"
RUNS_TABLE = "reporting_runs"
RESULT_COLUMNS = (
    "aggregate_name",
    "reporting_date",
    "route",
    "status",
    "aggregate_result",
)

_log = logging.getLogger(__name__)


@dataclass
class RunReport:
    """The outcome of each reporting date in a run."""

    already_stored: list[date] = field(default_factory=list)
    stored: list[date] = field(default_factory=list)
    failed: dict[date, Exception] = field(default_factory=dict)
    postponed: list[date] = field(default_factory=list)

    @property
    def status(self) -> str:
        """``failure`` if a date failed, ``stopped`` if one was postponed, else ``success``."""
        return "failure" if self.failed else "stopped" if self.postponed else "success"

    def raise_on_failure(self) -> None:
        """Raise ``RuntimeError`` if any date failed."""
        if self.failed:
            dates = ", ".join(map(str, self.failed))
            raise RuntimeError(f"The run failed for {dates}.") from next(
                iter(self.failed.values())
            )


def run_dates(
    inputs: Inputs,
    warehouse: Warehouse,
    dates: Sequence[date],
    retries: int = 2,
    stop_after: int | None = None,
) -> RunReport:
    """Compute and store results for dates that have no partition in the results table.

    A partition only becomes visible once complete, so a run can resume from the table without
    any other state. A date that still fails after ``retries`` additional attempts does not block
    the remaining dates. ``stop_after`` limits how many dates are stored. The run status and
    per-date outcomes are appended to ``reporting_runs``.
    """
    report = RunReport()
    terms = None
    for day in dict.fromkeys(dates):
        if warehouse.has_partition(RESULTS_TABLE, day):
            report.already_stored.append(day)
            continue
        if len(report.stored) == stop_after:
            report.postponed.append(day)
            continue
        if terms is None:
            terms = checkpoint_to_shared_folder(_validated_terms(inputs))
        if error := _store_date_with_retries(terms, inputs, warehouse, day, retries):
            report.failed[day] = error
        else:
            report.stored.append(day)
    _log.info("Reporting run ended with status %s: %s", report.status, report)
    outcome_cols = (date_array(days).alias(name) for name, days in vars(report).items())
    run_cols = (
        utc_now().alias("ended_at"),
        lit(report.status).alias("status"),
        *outcome_cols,
    )
    warehouse.append(
        RUNS_TABLE, inputs.spark.range(1, numPartitions=1).select(*run_cols)
    )
    return report


def _validated_terms(inputs: Inputs) -> DataFrame:
    """Return the signed terms of summations and subtractions.

    Each rejected equation produces a single row with a null box code.
    """
    additive = inputs.definitions.filter(notation.is_additive("equation"))
    eligible = notation.has_only_references("equation")
    labels = {
        "route": when(notation.has_minus("equation"), "subtraction").otherwise(
            "summation"
        ),
        "status": when(col("computable"), "stored").otherwise("rejected"),
    }
    routed = with_computable(
        additive, inputs.mapping, inputs.groups, eligible
    ).withColumns(labels)
    routed = checkpoint_to_shared_folder(
        routed.select("aggregate_name", "equation", *labels)
    )
    rejected = routed.filter("status = 'rejected'").drop("equation")
    terms = extract_signed_terms(routed.filter("status = 'stored'"), *labels)
    return terms.unionByName(rejected, allowMissingColumns=True)


def _store_date_with_retries(
    terms: DataFrame, inputs: Inputs, warehouse: Warehouse, day: date, retries: int
) -> Exception | None:
    """Write the results partition for one date. Return the last error if every attempt fails."""
    last_error = None
    for attempt in range(1, retries + 2):
        try:
            results = sum_signed_terms(terms, inputs.totals([day]), "route", "status")
            warehouse.replace_partitions(
                RESULTS_TABLE, results, "reporting_date", [day]
            )
            return None
        except (PySparkException, Py4JJavaError, OSError) as error:
            _log.warning("Attempt %d for %s failed: %s", attempt, day, error)
            last_error = error
    return last_error


def reporting_run(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Sequence[date] = QUARTER,
    retries: int = 2,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute all sums and subtractions into ``reporting_results``, resuming any earlier run.

    Returns the stored results for ``dates``, or raises if a date could not be stored.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    run_dates(Inputs(spark, data_dir), warehouse, dates, retries).raise_on_failure()
    results = warehouse.read(RESULTS_TABLE).filter(col("reporting_date").isin(*dates))
    return results.select(*RESULT_COLUMNS)


def reporting_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Sequence[date] = QUARTER,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Test recovery by stopping the reporting run after its first date and then resuming it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_dates(
        Inputs(spark, data_dir), warehouse, dates, stop_after=1
    ).raise_on_failure()
    return reporting_run(spark, data_dir, dates=dates, warehouse=warehouse)
