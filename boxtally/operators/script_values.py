"""Batch evaluation of a whole table of stored scripts.

Running the scripts individually would scan the positions once per script. Instead, their clauses
are parsed and joined to totals, so the number of scans does not depend on the number of scripts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    btrim,
    col,
    explode,
    explode_outer,
    expr,
    forall,
    inline,
    lit,
    struct,
    transform,
    when,
)

from boxtally.functions import sql_text
from boxtally.functions.columns import evaluate_once, money_difference, money_sum
from boxtally.operators.columnwise import ReportedCells, build_columnwise_filters
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping
from boxtally.operators.terms import extract_plain_sum_terms
from boxtally.operators.totals import Totals, filter_reporting_date, get_reporting_dates
from boxtally.scaling import (
    ROW_BYTES,
    checkpoint_to_shared_folder,
    fits_broadcast,
    repartition_for_parallelism,
)
from boxtally.schemas import DIMENSIONS


def parse_script_filters(
    scripts: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Add each script's ``status`` and the SQL literals that its clauses allow.

    The status is ``ok``, ``unsupported`` or ``no_script``. The literals are returned in
    ``admitted`` (per dimension), ``banks`` and ``dates``; null means no restriction.
    """
    script = col("sql_query")
    status = (
        when(script.isNull(), "no_script")
        .when(sql_text.is_supported_sum(script, dimensions), "ok")
        .otherwise("unsupported")
    )
    clauses = col("clauses")
    filter_cols = {
        "admitted": transform(
            lit(list(dimensions)),
            lambda name: sql_text.get_allowed_literals(clauses, name),
        ),
        "banks": sql_text.get_allowed_literals(clauses, lit("bank")),
        "dates": sql_text.get_allowed_literals(clauses, lit("reporting_date")),
    }
    parsed = evaluate_once(
        status=status, clauses=sql_text.parse_script_clauses(script, dimensions)
    )
    return (
        repartition_for_parallelism(scripts, "script_id")
        .select("*", parsed)
        .withColumns(filter_cols)
        .drop("clauses")
    )


def evaluate_stored_scripts(
    scripts: DataFrame, positions: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each script's ``status`` and, if that is ``ok``, the sum it would produce."""
    keys = ("script_id", "aggregate_name", "status")
    filters = checkpoint_to_shared_folder(
        parse_script_filters(scripts, dimensions).select(
            *keys, "admitted", "banks", "dates"
        )
    )
    # Contradictory clauses leave no allowed literals, so such a script selects no rows.
    runnable = filters.filter(
        "status = 'ok' AND NOT (array_size(banks) <=> 0 OR array_size(dates) <=> 0)"
    )
    reported_cells = ReportedCells(
        _filter_to_script_dates(runnable, positions), dimensions
    )

    # A slice is a (cell, date, bank) key, where a null field means all values of that field.
    slice_key = struct("cell_id", "day", "bank").alias("slice")
    all_cell_scripts = runnable.filter(
        forall("admitted", lambda literals: literals.isNull())
    )
    script_slices = (
        reported_cells.match(runnable)
        .unionByName(all_cell_scripts, allowMissingColumns=True)
        .withColumn("day", explode_outer("dates"))
        .withColumn("bank", explode_outer("banks"))
        .select("script_id", slice_key)
    )
    listed_banks = checkpoint_to_shared_folder(
        runnable.select(explode("banks").alias("bank")).distinct()
    )
    values = (
        script_slices.join(
            _compute_slice_totals(reported_cells, listed_banks).select(
                slice_key, "total"
            ),
            "slice",
        )
        .groupBy("script_id")
        .agg(money_sum("total").alias("aggregate_result"))
    )
    return filters.select(*keys).join(values, "script_id", "left")


def _filter_to_script_dates(filters: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter positions to the scripts' dates, or keep them all if any script has no date filter."""
    date_literals = filters.select(explode_outer("dates").alias("day")).distinct()
    dates = [
        day
        for (day,) in date_literals.select(
            btrim("day", lit("'")).cast("date")
        ).collect()
    ]
    return positions if None in dates else filter_reporting_date(positions, *dates)


def _compute_slice_totals(
    reported_cells: ReportedCells, listed_banks: DataFrame
) -> DataFrame:
    """Compute each slice's ``total``. Banks that no script lists count only in all-bank totals."""
    amounts = reported_cells.positions().withColumnRenamed("position_value", "total")
    bank_lookup = listed_banks.withColumn("named", lit(True))
    if fits_broadcast(bank_lookup.sparkSession, bank_lookup.count() * ROW_BYTES):
        bank_lookup = broadcast(bank_lookup)
    else:
        # Pre-aggregate to reduce skew from large banks before the join shuffles by bank.
        per_bank = amounts.groupBy("cell_id", "reporting_date", "bank")
        amounts = per_bank.agg(F.sum("total").alias("total"))
    return (
        amounts.withColumn("bank", sql_text.literal("bank"))
        .join(bank_lookup, "bank", "left")
        .groupBy(
            "cell_id", "reporting_date", expr("if(named, bank, 'other')").alias("bank")
        )
        .agg(F.sum("total").alias("total"))
        .withColumn("day", sql_text.literal(col("reporting_date").cast("string")))
        .cube("cell_id", "day", "bank")
        .agg(F.sum("total").alias("total"))
    )


def reconcile_stored_scripts(
    scripts: DataFrame, positions: DataFrame, mapping: BoxMapping, groups: BankGroups
) -> DataFrame:
    """Compare each dated, supported script's result with that of its original plain sum."""
    dated_scripts = scripts.filter("reporting_date IS NOT NULL")
    equations = dated_scripts.selectExpr(
        "script_id", "reporting_date", "original_equation AS equation"
    )
    keys = ("script_id", "reporting_date")
    terms = extract_plain_sum_terms(
        repartition_for_parallelism(equations, "script_id"), mapping, groups, keys
    )
    equation_results = (
        Totals.of(positions, mapping, groups, get_reporting_dates(dated_scripts))
        .attach(terms)
        .groupBy("script_id")
        .agg(money_sum("total").alias("equation_result"))
    )
    return (
        evaluate_stored_scripts(dated_scripts, positions, mapping.dimensions)
        .filter("status = 'ok'")
        .selectExpr("script_id", "aggregate_name", "aggregate_result AS script_result")
        .join(equation_results, "script_id")
        .withColumn("difference", money_difference("script_result", "equation_result"))
        .withColumn("agrees", expr("script_result <=> equation_result"))
    )


def audit_filter_scripts(
    scripts: DataFrame, mapping: BoxMapping, groups: BankGroups
) -> DataFrame:
    """Find the dimensions where a supported script differs from its plain sum's expected filter.

    The ``fault`` is ``left_out`` if no clause restricts the dimension. Otherwise it is
    ``wrong_values``, reported with the script's missing and unexpected SQL literals.
    """
    equations = repartition_for_parallelism(
        scripts.selectExpr("script_id", "original_equation AS equation"), "script_id"
    )
    terms = extract_plain_sum_terms(equations, mapping, groups, keep=["script_id"])
    expected_filters = build_columnwise_filters(terms, mapping, key="script_id")
    per_dimension = arrays_zip(
        lit(list(mapping.dimensions)).alias("dimension"), "admitted", "needed"
    )
    return (
        parse_script_filters(scripts, mapping.dimensions)
        .filter("status = 'ok'")
        .join(
            expected_filters.selectExpr("script_id", "admitted AS needed"), "script_id"
        )
        .select("script_id", "aggregate_name", inline(per_dimension))
        .selectExpr(
            "script_id",
            "aggregate_name",
            "dimension",
            "if(admitted IS NULL, 'left_out', 'wrong_values') AS fault",
            "sort_array(array_except(needed, admitted)) AS dropped_values",
            "sort_array(array_except(admitted, needed)) AS invented_values",
        )
        .filter(
            "fault = 'left_out' OR size(dropped_values) + size(invented_values) > 0"
        )
    )
