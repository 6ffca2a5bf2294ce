"""Validate sketches against exact results and models against held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime
from statistics import median

import numpy as np
import pandas as pd
import pytest

from boxtally.plans import aggregates, learning, positions
from boxtally.plans.aggregates_sql import EXACT_CONTRIBUTOR_COUNTS
from boxtally.plans.common_sql import (
    DIMENSION_COLUMNS_SQL,
    CELL_JOIN_CONDITION,
    COMMON_CTES,
)
from boxtally.plans.positions_sql import BANK_TOTALS
from tests.sql_checks import assert_same_rows, table_to_rows, run_sql
from tests.tables import (
    DAY,
    make_box_mapping_rows,
    collect_by_name,
    make_equation_rows,
    position,
    write_tables,
)

FORM_COUNTS_SQL = f"""
SELECT bank, coalesce(bank_type, '') AS bank_type, table_code, count(*) AS matched
FROM bank_positions AS p
JOIN (SELECT DISTINCT table_code, {DIMENSION_COLUMNS_SQL} FROM box_mapping WHERE table_code IS NOT NULL) AS m
    ON {CELL_JOIN_CONDITION}
JOIN banks USING (bank)
GROUP BY ALL"""


def test_approx_contributor_counts_are_within_tolerance(spark, data_dir):
    estimates = collect_by_name(
        aggregates.approx_contributor_counts(spark, data_dir), "contributors"
    )
    exact_counts = dict(table_to_rows(run_sql(EXACT_CONTRIBUTOR_COUNTS, data_dir)))
    assert estimates.keys() == exact_counts.keys()
    for name, count in exact_counts.items():
        assert abs(estimates[name] - count) <= max(0.05 * count, min(count, 1))


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    sql = f"""{COMMON_CTES} SELECT box_code, list(position_value ORDER BY position_value) FROM placed
        WHERE position_value IS NOT NULL GROUP BY ALL"""
    values_by_box = dict(table_to_rows(run_sql(sql, data_dir)))
    rows = positions.approx_box_quantiles(spark, data_dir).collect()
    assert {row.box_code: row.value_count for row in rows} == {
        box: len(v) for box, v in values_by_box.items()
    }
    for box, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for probability, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = bisect_left(values_by_box[box], estimate) + 1
            max_rank = bisect_right(values_by_box[box], estimate)
            assert min_rank <= max_rank
            assert (
                max(min_rank - probability * count, probability * count - max_rank)
                <= 0.01 * count + 1
            )


def test_forecast_covers_recently_reporting_banks(spark, data_dir):
    recent_dates = {date(2024, month, 1) for month in (6, 7, 8)}
    history = sorted(table_to_rows(run_sql(BANK_TOTALS, data_dir)))
    rows = learning.forecast_bank_positions(spark, data_dir).collect()
    last_totals = {
        (bank, box): total for bank, box, day, total in history if day in recent_dates
    }
    assert sorted((row[:2], row.last_total) for row in rows) == sorted(
        last_totals.items()
    )
    assert np.isfinite([row.predicted_total for row in rows]).all()


def test_forecast_outperforms_last_total_baseline(spark, medium_dir):
    history = table_to_rows(run_sql(BANK_TOTALS, medium_dir))
    actuals = {
        (bank, box): float(total)
        for bank, box, day, total in history
        if day == DAY and total
    }
    rows = [
        row
        for row in learning.forecast_bank_positions(spark, medium_dir).collect()
        if row[:2] in actuals
    ]

    def median_relative_error(column):
        return median(abs(float(row[column]) / actuals[row[:2]] - 1) for row in rows)

    assert len(rows) > 1000
    assert median_relative_error("predicted_total") <= 0.8 * median_relative_error(
        "last_total"
    )


def test_forecast_applies_prior_year_growth_and_ignores_target_month(spark, tmp_path):
    totals = {
        date(2023, 8, 1): 100,
        date(2023, 9, 1): 110,
        date(2024, 8, 1): 200,
        DAY: 999_999,
    }
    position_rows = [
        position(i, "A", total, reporting_date=day)
        for i, (day, total) in enumerate(totals.items())
    ]
    input_dir = write_tables(
        tmp_path, box_mapping=make_box_mapping_rows("A"), bank_positions=position_rows
    )
    assert learning.forecast_bank_positions(
        spark, input_dir
    ).first().predicted_total == pytest.approx(220)


def test_imputation_reduces_flash_error_against_final_results(spark, medium_dir):
    actual_df = aggregates.flash_versus_final(spark, medium_dir)
    estimates_df = learning.estimate_flash_aggregates(spark, medium_dir)
    flash = collect_by_name(estimates_df, "flash_result")
    estimated = collect_by_name(estimates_df, "estimated_result")
    final = collect_by_name(actual_df.where("final_result != 0"), "final_result")

    def median_relative_error(results):
        return median(
            abs((results[name] or 0) / value - 1) for name, value in final.items()
        )

    assert flash == collect_by_name(actual_df, "flash_result")
    assert median_relative_error(estimated) < median_relative_error(flash) / 2


def test_imputes_only_late_returns_for_due_boxes(spark, tmp_path):
    august = date(2024, 8, 1)
    position_rows = [
        position(1, "DUE", 1, bank="on time"),
        position(2, "DUE", 20, bank="late", reporting_date=august),
        position(3, "DUE", 300, bank="late", received_at=datetime(2024, 10, 11)),
        position(4, "NOT DUE", 4000, bank="late", reporting_date=august),
    ]
    input_dir = write_tables(
        tmp_path,
        equations=make_equation_rows({"X": "[BX.DUE]+[BX.NOT DUE]"}),
        box_mapping=make_box_mapping_rows("DUE", "NOT DUE"),
        bank_positions=position_rows,
    )
    assert learning.estimate_flash_aggregates(spark, input_dir).collect() == [
        ("X", 1, 21, 1)
    ]


def get_clustered_profiles(spark, data_dir):
    counts_pdf = run_sql(FORM_COUNTS_SQL, data_dir).to_pandas()
    pivot_pdf = counts_pdf.pivot(
        index=["bank", "bank_type"], columns="table_code", values="matched"
    ).fillna(0)
    clusters_pdf = (
        learning.cluster_banks(spark, data_dir).toPandas().sort_values("bank")
    )
    assert list(zip(clusters_pdf.bank, clusters_pdf.matched_rows)) == list(
        pivot_pdf.sum(axis=1).droplevel(1).items()
    )
    return pivot_pdf.div(pivot_pdf.sum(axis=1), axis=0).set_index(
        pd.Index(clusters_pdf.peer_group), append=True
    )


def test_every_reporting_bank_gets_a_peer_group(spark, edge_dir):
    labels = get_clustered_profiles(spark, edge_dir).index.get_level_values(
        "peer_group"
    )
    assert set(labels) <= set(range(8))


def test_variance_within_peer_groups_is_no_higher_than_within_bank_types(
    spark, medium_dir
):
    profiles = get_clustered_profiles(spark, medium_dir)

    def within_group_sum_of_squares(group_key):
        return (
            ((profiles - profiles.groupby(group_key).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert within_group_sum_of_squares("peer_group") <= within_group_sum_of_squares(
        "bank_type"
    )


def test_rejection_risk_meets_holdout_auc_threshold_without_label_leakage(
    spark, medium_dir, tmp_path
):
    holdout_filter = "reporting_date >= DATE '2024-07-01'"
    predictions = learning.predict_script_rejection(spark, medium_dir).toArrow()
    labels = run_sql(
        f"SELECT script_id, review_verdict FROM stored_scripts WHERE {holdout_filter}",
        medium_dir,
    )
    joined_pdf = predictions.to_pandas().merge(
        labels.to_pandas(), how="outer", validate="1:1"
    )
    assert (
        joined_pdf.rejection_risk.between(0, 1).all()
        and len(joined_pdf) == labels.num_rows
    )
    rejected_scores, accepted_scores = (
        joined_pdf.rejection_risk[joined_pdf.review_verdict == v].to_numpy()
        for v in ("rejected", "accepted")
    )
    assert (np.sign(rejected_scores[:, None] - accepted_scores).mean() + 1) / 2 >= 0.8

    masked_labels_sql = (
        f"SELECT * REPLACE (if({holdout_filter}, NULL, review_verdict) AS review_verdict) "
        "FROM stored_scripts"
    )
    input_dir = write_tables(
        tmp_path, stored_scripts=run_sql(masked_labels_sql, medium_dir).to_pylist()
    )
    assert_same_rows(
        learning.predict_script_rejection(spark, input_dir).toArrow(), predictions
    )


def test_rejection_risk_defaults_to_half_without_training_labels(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        stored_scripts=[{"script_id": 1, "reporting_date": DAY}, {"script_id": 2}],
    )
    assert learning.predict_script_rejection(spark, input_dir).collect() == [
        (1, None, 0.5)
    ]


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, tmp_path):
    num_banks = 40_000
    position_rows = [
        position(n, "AB"[n % 2], n * 7919 % num_banks, bank=f"B{n}")
        for n in range(num_banks)
    ]
    equation_rows = make_equation_rows(
        {"one": "[BX.A]", "both": "[BX.A]+[BX.B]+[BX.A]"}
    )
    input_dir = write_tables(
        tmp_path,
        equations=equation_rows,
        box_mapping=make_box_mapping_rows("A", "B"),
        bank_positions=position_rows,
    )
    estimates = collect_by_name(
        aggregates.approx_contributor_counts(spark, input_dir), "contributors"
    )
    assert estimates == pytest.approx(
        {"one": num_banks / 2, "both": num_banks}, rel=0.05
    )
    for _, _, *quantiles in positions.approx_box_quantiles(spark, input_dir).collect():
        relative_ranks = [float(value) / num_banks for value in quantiles]
        assert relative_ranks == pytest.approx([0.05, 0.5, 0.95], abs=0.01)
