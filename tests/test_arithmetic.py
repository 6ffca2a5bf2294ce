"""Tests for equation constants, products and functions against exact fractions and known results."""

import re
from datetime import date

import pytest

from boxtally.functions.exact import MAX_WEIGHT
from boxtally.plans import aggregates
from boxtally.plans.equations import equation_tokens, linear_terms, validate_equations
from tests import brute_force
from tests.sql_checks import assert_result
from tests.tables import (
    DAY,
    make_box_mapping_rows,
    collect_by_name,
    make_equation_rows,
    position,
    write_tables,
)


def evaluate_on_all_dates(equations, data_dir):
    totals = brute_force.totals(data_dir)
    dates = brute_force.dates(data_dir)
    assert equations
    return [(eq.name, day, eq.value(totals, day)) for eq in equations for day in dates]


def test_all_equations_match_brute_force(spark, data_dir):
    totals = brute_force.totals(data_dir)
    expected = [
        (eq.name, DAY, eq.computable, eq.value(totals, DAY) if eq.computable else None)
        for eq in brute_force.book(data_dir)
    ]
    assert_result(aggregates.evaluate_equations(spark, data_dir), expected)


def test_weighted_sums(spark, data_dir):
    equations = [
        eq
        for eq in brute_force.book(data_dir)
        if eq.computable and "N" in eq.shape and brute_force.is_linear(eq.tree)
    ]
    assert_result(
        aggregates.weighted_sum(spark, data_dir),
        evaluate_on_all_dates(equations, data_dir),
    )


def test_products_and_ratios(spark, data_dir):
    def is_product_or_ratio(shape):
        factors = re.split(r"[*/]", re.sub(r"\([-+R]+\)", "R", shape))
        return set(factors) <= {"R", "N"} and factors.count("R") >= 2

    equations = [
        eq
        for eq in brute_force.book(data_dir)
        if eq.computable and is_product_or_ratio(eq.shape)
    ]
    assert_result(
        aggregates.product_ratio(spark, data_dir),
        evaluate_on_all_dates(equations, data_dir),
    )


def test_linear_terms(spark, data_dir):
    expected = [
        (
            eq.name,
            i,
            *eq.references[i],
            None if coefficient is None else float(coefficient),
        )
        for eq in brute_force.book(data_dir)
        if eq.arithmetic and brute_force.is_linear(eq.tree)
        for i, coefficient in enumerate(brute_force.coefficients(eq.tree))
    ]
    assert_result(linear_terms(spark, data_dir), expected)


def test_exact_and_columnwise_matching_return_expected_sums(spark, tmp_path):
    cells = {"P": ("a", "x"), "Q": ("b", "y"), "N": ("a", None), "Z": ("c", "z")}
    reported_cells = [("a", "x"), ("b", "y"), ("a", "y"), ("b", "x"), ("a", None)]
    input_dir = write_tables(
        tmp_path,
        equations=make_equation_rows(
            {
                "two": "[BX.P]+[BX.Q]",
                "twice": "[BX.P]+[BX.P]",
                "null": "[BX.N]",
                "none": "[BX.Z]",
            }
        ),
        box_mapping=[
            {"box_code": code, "met": met, "cud": cud}
            for code, (met, cud) in cells.items()
        ],
        bank_positions=[
            position(i, met, 10**i, cud=cud)
            for i, (met, cud) in enumerate(reported_cells)
        ],
    )
    exact_sums = collect_by_name(aggregates.sum_positions(spark, input_dir))
    assert exact_sums == {"two": 11, "twice": 2, "null": 10000, "none": None}
    columnwise_sums = collect_by_name(
        aggregates.sum_positions_columnwise(spark, input_dir)
    )
    assert columnwise_sums == {"two": 1111, "twice": 1, "null": 10000, "none": None}


def test_very_long_and_deeply_nested_equations(spark, tmp_path):
    equations = {
        "long": "+".join(["[BX.A]STOCK"] * 20_000),
        "deep": "-(" * 3001 + "[BX.A]" + ")" * 3001,
        "scaled": "(" * 3000 + "[BX.A]" + "/3)*3" * 3000,
        "ratio": "/".join(["[BX.A]*[BX.A]"] * 2000),
    }
    input_dir = write_tables(
        tmp_path,
        equations=make_equation_rows(equations),
        box_mapping=make_box_mapping_rows("A"),
        bank_positions=[position(1, "A", 7)],
    )
    assert validate_equations(spark, input_dir).isEmpty()
    assert (
        equation_tokens(spark, input_dir).filter("aggregate_name = 'long'").count()
        == 39_999
    )
    assert collect_by_name(aggregates.signed_sum(spark, input_dir)) == {"deep": -7}
    assert collect_by_name(aggregates.product_ratio(spark, input_dir)) == {"ratio": 49}
    values = collect_by_name(aggregates.evaluate_equations(spark, input_dir))
    assert values == {"long": 140_000, "deep": -7, "scaled": 7, "ratio": 49}


# Box A is reported for all of these months of 2024, and box B from July on.
MONTHS = (3, 6, 7, 8, 9)
FLOW_CASES = {
    "flow([BX.A])": ("ok", [None, None, -6, 9, 3]),
    "[BX.A]BTFLOW-[BX.B]BNFLOW": ("ok", [None, None, -6, 8, 1]),
    "Flow([BX.A]STOCK+[BX.B])": ("ok", [None, None, -5, 10, 5]),
    "net_inflow([BX.A]BTFLOW)": ("ok", [None, None, None, 15, -6]),
    "lag([BX.A]*2)": ("ok", [None, None, 20, 8, 26]),
    "AVG([BX.A])": ("ok", [None, None, 7, 8.5, 14.5]),
    "abs(-[BX.B])": ("ok", [None, None, 1, 2, 4]),
    "round2(-[BX.B]/8)": ("ok", [None, None, -0.13, -0.25, -0.5]),
    "max(flow([BX.A]),0.0)": ("ok", [None, None, 0, 9, 3]),
    "min([BX.A], 5, -[BX.B]+8)": ("ok", [2, 5, 4, 5, 4]),
    "größe([BX.A])": ("unknown_function", [None] * 5),
    "İ([BX.A])": ("unknown_function", [None] * 5),
    "flow([BX.NOPE])": ("unknown_reference", [None] * 5),
    "flow([BX.A]+)": ("malformed", [None] * 5),
    "abs([BX.A],1)": ("malformed", [None] * 5),
    "[BX.A]abs([BX.B])": ("malformed", [None] * 5),
    "cash flow": ("malformed", [None] * 5),
}


@pytest.fixture(scope="module")
def flow_results(spark, tmp_path_factory):
    reported_values = [
        *zip("AAAAA", MONTHS, (2, 10, 4, 13, 16)),
        *zip("BBB", MONTHS[2:], (1, 2, 4)),
    ]
    quarterly_row = {
        "seq": -1,
        "aggregate_name": "quarterly",
        "equation": "flow([BX.A])",
        "frequency": "q ",
    }
    input_dir = write_tables(
        tmp_path_factory.mktemp("flows"),
        equations=[*make_equation_rows({eq: eq for eq in FLOW_CASES}), quarterly_row],
        box_mapping=make_box_mapping_rows("A", "B"),
        bank_positions=[
            position(i, box, value, reporting_date=date(2024, month, 1))
            for i, (box, month, value) in enumerate(reported_values)
        ],
    )
    return (
        aggregates.evaluate_flow_equations(spark, input_dir)
        .orderBy("reporting_date")
        .collect()
    )


@pytest.mark.parametrize("text", FLOW_CASES)
def test_flow_functions(flow_results, text):
    expected_status, expected_values = FLOW_CASES[text]
    rows = [row for row in flow_results if row.aggregate_name == text]
    assert [row.aggregate_result for row in rows] == expected_values
    assert {row.status for row in rows} == {expected_status}


def test_quarterly_flow_subtracts_previous_quarter(flow_results):
    rows = [row for row in flow_results if row.aggregate_name == "quarterly"]
    by_month = {row.reporting_date.month: row.aggregate_result for row in rows}
    assert by_month == {3: None, 6: 8, 9: 6}


def write_equations_with_value_seven(data_dir, equations):
    return write_tables(
        data_dir,
        equations=make_equation_rows(
            {eq: eq.replace("A", "[BX.A]") for eq in equations}
        ),
        box_mapping=make_box_mapping_rows("A"),
        bank_positions=[position(1, "A", 7)],
    )


def test_sums_differences_products_and_ratios_avoid_python_udfs(
    spark, tmp_path, capsys
):
    expected = {"A+A": 14, "A-(A+A)": -7, "A*(A+A)/2/A": 7}
    result_df = aggregates.evaluate_equations(
        spark, write_equations_with_value_seven(tmp_path, expected)
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert collect_by_name(result_df) == expected


def test_weighted_sums_are_exact_at_and_above_max_weight(spark, tmp_path):
    expected = {"A/3*3-A": 0}
    for weight in (MAX_WEIGHT, MAX_WEIGHT + 1):
        expected |= {f"A*{weight}-A*{weight - 1}": 7, f"A/{weight}": 7 / weight}
    assert (
        collect_by_name(
            aggregates.weighted_sum(
                spark, write_equations_with_value_seven(tmp_path, expected)
            )
        )
        == expected
    )


def test_large_coefficient_divided_by_zero_is_null(spark, tmp_path):
    terms_df = linear_terms(
        spark, write_equations_with_value_seven(tmp_path, [f"A*{'9' * 320}/0"])
    )
    assert_result(terms_df.select("coefficient"), [(None,)])
