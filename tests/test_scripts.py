"""Test SQL scripts by executing them, and the script table by reading it back."""

import json
from datetime import date

from boxtally.operators import script_values
from boxtally.operators.scripts import finalize_scripts
from boxtally.plans import aggregates, scripts
from boxtally.plans.common_sql import (
    COMMON_CTES,
    computability_sql,
    reference_join_condition,
    reference_terms_sql,
)
from boxtally.plans.inputs import Inputs
from boxtally.scaling import BROADCAST_LIMIT_SETTING
from boxtally.schemas import DIMENSIONS
from tests import brute_force
from tests.edge_tables import CSV_HEADER, SUM_QUERY_PREFIX
from tests.sql_checks import assert_result, connect
from tests.tables import (
    DAY,
    make_box_mapping_rows,
    collect_by_name,
    make_equation_rows,
    position,
    write_tables,
)

EQUATION_RESULTS_SQL = f"""{COMMON_CTES},
drafted_for AS ({computability_sql("(SELECT *, original_equation AS equation FROM stored_scripts)")})
SELECT script_id, sum(box_total)
FROM ({reference_terms_sql("drafted_for WHERE plain_sum", "script_id, reporting_date")}) AS r
LEFT JOIN totals AS t ON {reference_join_condition("r", "t")} AND t.reporting_date = r.reporting_date
WHERE r.reporting_date IS NOT NULL
GROUP BY ALL"""


def run_script(conn, script):
    [(value,)] = conn.sql(script).fetchall()
    return value


def run_stored_scripts(conn):
    script_rows = conn.sql(
        "SELECT script_id, aggregate_name, sql_query FROM stored_scripts"
    ).fetchall()
    for script_id, name, script in script_rows:
        if script is None:
            yield script_id, name, "no_script", None
        elif brute_force.is_supported_script(script):
            yield script_id, name, "ok", run_script(conn, script)
        else:
            yield script_id, name, "unsupported", None


def test_stored_script_values_match_direct_execution(spark, data_dir):
    expected = list(run_stored_scripts(connect(data_dir)))
    assert_result(scripts.evaluate_stored_scripts(spark, data_dir), expected)


def test_script_values_do_not_depend_on_broadcasts(spark, edge_dir, settings):
    settings(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    expected = list(run_stored_scripts(connect(edge_dir)))
    assert_result(scripts.evaluate_stored_scripts(spark, edge_dir), expected)


def test_script_date_filters_are_pushed_down(spark, tmp_path, settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    input_dir = write_tables(
        tmp_path,
        stored_scripts=[
            {"script_id": 1, "sql_query": f"{SUM_QUERY_PREFIX}reporting_date = '{DAY}'"}
        ],
        bank_positions=[
            position(1, "A", 5),
            position(2, "A", 70, reporting_date=date(2024, 8, 1)),
        ],
    )
    result_df = scripts.evaluate_stored_scripts(spark, input_dir)
    result_df.explain()
    assert f"EqualTo(reporting_date,{DAY})" in capsys.readouterr().out
    assert_result(result_df, [(1, None, "ok", 5)])


def test_reconciliation_compares_script_and_equation(spark, data_dir):
    conn = connect(data_dir)
    equation_results = dict(conn.sql(EQUATION_RESULTS_SQL).fetchall())
    expected = [
        (
            script_id,
            name,
            value,
            equation_value,
            (value or 0) - (equation_value or 0),
            value == equation_value,
        )
        for script_id, name, status, value in run_stored_scripts(conn)
        if status == "ok" and script_id in equation_results
        for equation_value in [equation_results[script_id]]
    ]
    assert_result(scripts.reconcile_stored_scripts(spark, data_dir), expected)


def test_summation_scripts_match_columnwise_sums(spark, edge_dir):
    conn = connect(edge_dir)
    expected_sums = collect_by_name(
        aggregates.sum_positions_columnwise(spark, edge_dir)
    )
    scripts_by_name = collect_by_name(
        scripts.build_summation_scripts(spark, edge_dir), "sql_query"
    )
    all_bank_scripts = {
        name: script
        for name, script in scripts_by_name.items()
        if script and "BANK IN" not in script
    }
    assert len(all_bank_scripts) > 20
    for name, script in all_bank_scripts.items():
        assert run_script(conn, script) == expected_sums[name]


def test_rule_based_scripts_pass_audit(spark, edge_dir):
    inputs = Inputs(spark, edge_dir)
    scripts_df = scripts.build_summation_scripts(spark, edge_dir).filter(
        "sql_query IS NOT NULL"
    )
    scripts_df = scripts_df.selectExpr("*", "xxhash64(aggregate_name) AS script_id")
    assert script_values.parse_script_filters(scripts_df).select(
        "status"
    ).distinct().collect() == [("ok",)]
    assert (
        script_values.audit_filter_scripts(
            scripts_df, inputs.mapping, inputs.groups
        ).collect()
        == []
    )


def test_audit_reports_omitted_dimensions_and_missing_or_unexpected_values(
    spark, tmp_path
):
    null_filters = "".join(f" AND {name} IS NULL" for name in DIMENSIONS[2:])
    script_row = {
        "original_equation": "[BX.A]+[BX.B]",
        "sql_query": f"{SUM_QUERY_PREFIX}met IN ('A', 'Z'){null_filters}",
    }
    input_dir = write_tables(
        tmp_path,
        stored_scripts=[{"script_id": 1, **script_row}],
        box_mapping=make_box_mapping_rows("A", "B"),
    )
    assert_result(
        scripts.audit_filter_scripts(spark, input_dir).drop(
            "script_id", "aggregate_name"
        ),
        [("met", "wrong_values", "'B'", "'Z'"), ("cud", "left_out", None, None)],
    )


def test_subtraction_scripts_match_signed_totals(spark, data_dir, warehouse):
    conn = connect(data_dir)
    totals = brute_force.totals(data_dir)
    script_rows = scripts.build_subtraction_scripts(
        spark, data_dir, warehouse=warehouse
    ).collect()
    subtraction_equations = {
        equation.name: equation
        for equation in brute_force.book(data_dir)
        if set(equation.shape) & set("+-*/") == {"-"}
    }
    assert sorted(row.aggregate_name for row in script_rows) == sorted(
        subtraction_equations
    )
    for name, is_valid, added_codes, subtracted_codes, script, day in script_rows:
        equation = subtraction_equations[name]
        assert (is_valid, day) == (
            equation.computable and "N" not in equation.shape,
            DAY,
        )
        if is_valid:
            signed_codes = list(
                zip(brute_force.coefficients(equation.tree), equation.codes)
            )
            assert added_codes == ",".join(
                code for sign, code in signed_codes if sign > 0
            )
            assert subtracted_codes == ",".join(
                code for sign, code in signed_codes if sign < 0
            )
            value = run_script(conn, script)
            assert (None if value is None else float(value)) == equation.value(
                totals, DAY
            )
        else:
            assert (added_codes, subtracted_codes, script) == (None, None, None)
    stored_scripts = collect_by_name(warehouse.read(scripts.SCRIPT_TABLE), "sql_query")
    assert stored_scripts == {
        row.aggregate_name: row.sql_query for row in script_rows if row.valid
    }


def test_subtraction_script_returns_same_result_on_spark(spark, edge_dir):
    scripts_by_name = collect_by_name(
        scripts.build_subtraction_scripts(spark, edge_dir).filter("valid"), "sql_query"
    )
    script = next(
        sql
        for _, sql in sorted(scripts_by_name.items())
        if "O''K" in sql and "chr(92)" in sql
    )
    tables = ("box_mapping", "bank_positions", "bank_group_members")
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM parquet.`{edge_dir}/{name}.parquet`)"
        for name in tables
    )
    assert spark.sql(f"WITH {ctes} {script}").first()[0] == run_script(
        connect(edge_dir), script
    )


def test_runs_append_to_script_table_and_return_only_new_rows(
    spark, tmp_path, warehouse
):
    input_dir = write_tables(
        tmp_path,
        equations=make_equation_rows(
            {"good": "[B.G][BX.A]+[BX.B]", "faulty": "[BX.NOPE]"}
        ),
        box_mapping=make_box_mapping_rows("A", "B"),
        bank_group_members=[{"bank_group": "G", "bank": "B1"}],
    )
    scripts.build_summation_scripts(spark, input_dir, warehouse=warehouse)
    second_run_df = scripts.build_summation_scripts(
        spark,
        input_dir,
        reporting_date=date(2025, 1, 1),
        measure="AMOUNT",
        banks=["O'B"],
        warehouse=warehouse,
    )
    assert (second_run_df.count(), warehouse.read(scripts.SCRIPT_TABLE).count()) == (
        2,
        4,
    )
    scripts_by_name = collect_by_name(second_run_df, "sql_query")
    assert scripts_by_name["faulty"] is None
    assert scripts_by_name["good"].startswith(
        "SELECT SUM(AMOUNT) as aggregate_result FROM bank_positions "
        "WHERE (MET = 'A' OR MET = 'B') AND (CUD IS NULL) AND "
    )
    assert scripts_by_name["good"].endswith(
        " AND REPORTING_DATE = '2025-01-01' AND BANK IN ( 'O''B')"
    )
    assert collect_by_name(warehouse.read(scripts.SCRIPT_TABLE), "equation")[
        "good"
    ] == {
        "original_equation": "[B.G][BX.A]+[BX.B]",
        "operators": '["+"]',
        "box_codes": '["A","B"]',
        "bank_groups": '["G"]',
        "execution_order": "summation",
    }


def test_different_jobs_share_the_script_table(spark, edge_dir, warehouse):
    draft_count = scripts.store_drafted_scripts(
        spark, edge_dir, warehouse=warehouse
    ).count()
    standalone_count = scripts.append_scripts(spark, edge_dir).count()
    assert (
        scripts.append_scripts(spark, edge_dir, warehouse=warehouse).count()
        == draft_count + standalone_count
    )
    reply_scripts_df = warehouse.read(scripts.SCRIPT_TABLE).join(
        spark.read.parquet(f"{edge_dir}/model_replies.parquet").selectExpr(
            "reply_id", "prompt_version AS version", "replied_at"
        ),
        "reply_id",
    )
    assert (
        reply_scripts_df.filter(
            "created_at = replied_at AND prompt_version <=> version"
        ).count()
        == draft_count
    )


def test_lookup_scripts_are_written_as_json(spark, tmp_path, warehouse):
    input_dir = write_tables(
        tmp_path, equations=make_equation_rows({"N£": "[BX.B]+[BX.O'K]+[BX.B]"})
    )
    scripts.render_lookup_scripts(spark, input_dir, warehouse=warehouse)
    assert json.loads(warehouse.read("lookup_scripts").first().record) == {
        "aggregate_name": "N£",
        "Equation": {
            "original_equation": "[BX.B]+[BX.O'K]+[BX.B]",
            "operators": ["+"],
            "box_codes": ["B", "O'K", "B"],
            "bank_groups": [],
            "execution_order": "summation",
        },
        "SQL_Query": "SELECT * FROM box_mapping WHERE box_code IN ('B', 'O''K');",
    }


def test_resolved_lookups_contain_all_mapping_columns_except_dps(
    spark, edge_dir, warehouse
):
    scripts.resolve_drafted_lookups(spark, edge_dir, warehouse=warehouse)
    conn = connect(edge_dir)
    resolved_rows = warehouse.read("resolved_lookups").filter("error IS NULL").collect()
    assert resolved_rows
    for row in resolved_rows:
        expected = conn.sql(
            f"SELECT * EXCLUDE dps FROM ({row.sql_query[:-1]})"
        ).fetchall()
        assert sorted(map(tuple, row.result), key=repr) == sorted(expected, key=repr)


def test_finalize_scripts_changes_only_query_prefix_and_suffix(spark):
    query_with_literal = "SELECT bank FROM t WHERE x = 'SELECT *'"
    draft_rows = [
        (" SELECT * FROM bank_positions WHERE met = ';' ;\n", None),
        (query_with_literal, None),
    ]
    drafts_df = spark.createDataFrame(
        draft_rows, "sql_query string, original_equation string"
    )
    date_filter = f" AND REPORTING_DATE = '{DAY}'"
    expected = [
        (f"{SUM_QUERY_PREFIX}met = ';' {date_filter}", None),
        (query_with_literal + date_filter, None),
    ]
    assert_result(finalize_scripts(drafts_df, DAY, []), expected)


def test_formula_scripts_return_expected_values_on_spark(spark, tmp_path, warehouse):
    expected = {
        "[BX.A] - 0.5 * ([BX.it's] - [B.G][BX.A]STOCK) / 2 + [BX.NONE] * 3": 10.25,
        "0.1*[BX.A]+0.2*[BX.A]-0.3*[BX.A]": 0,
        "-[BX.A]/([BX.A]-[BX.A])": None,
        "-(" * 301 + "[BX.A]" + ")*1" * 301: -10,
    }
    input_dir = write_tables(
        tmp_path,
        equations=make_equation_rows(
            {text: text for text in (*expected, "2*[BX.Z]", "[BX.A]-[BX.A]")}
        ),
        box_mapping=make_box_mapping_rows("A", "A", "it's", "NONE"),
        bank_positions=[
            position(1, "A", 7),
            position(2, "A", 3, bank="C"),
            position(3, "it's", 2),
        ],
        bank_group_members=[{"bank_group": "G", "bank": "C"}] * 2,
    )
    scripts_by_name = collect_by_name(
        scripts.build_formula_scripts(spark, input_dir, warehouse=warehouse),
        "sql_query",
    )
    assert scripts_by_name.pop("2*[BX.Z]") is None
    assert (
        collect_by_name(warehouse.read("sql_scripts"), "sql_query") == scripts_by_name
    )
    tables = ("bank_positions", "box_mapping", "bank_group_members")
    spark.catalog.setCurrentDatabase(
        Inputs(spark, input_dir).in_catalog(warehouse, tables)
    )
    for table in tables:
        spark.catalog.dropTempView(table)
    try:
        results = {
            name: spark.sql(script).first()[0]
            for name, script in scripts_by_name.items()
        }
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert results == expected


def test_requested_scripts_use_latest_uploaded_equations(spark, tmp_path, warehouse):
    request_specs = [
        ("X", DAY),
        ("X", DAY),
        ("Y", DAY),
        ("Z", DAY),
        ("X", None),
        (None, DAY),
    ]
    input_dir = write_tables(
        tmp_path,
        equations=make_equation_rows({"X": "[BX.A]", "Y": "-[BX.A]"}),
        equation_files=[
            {"file_id": 1, "csv_text": f"{CSV_HEADER}\nX,,[BX.A]*2,,\nX,,[BX.B],,"}
        ],
        box_mapping=make_box_mapping_rows("A", "B"),
        run_requests=[
            {"aggregate_name": name, "reporting_date": day}
            for name, day in request_specs
        ],
    )
    null_filters = "".join(f" AND ({name.upper()} IS NULL)" for name in DIMENSIONS[1:])
    format_script = f"{SUM_QUERY_PREFIX}(MET = '{{}}'){null_filters} AND REPORTING_DATE = '{{}}'".format
    assert_result(
        scripts.build_requested_scripts(spark, input_dir, warehouse=warehouse),
        [
            ("X", DAY, "[BX.B]", "stored", format_script("B", DAY)),
            ("Y", DAY, "-[BX.A]", "not_plain_sum", None),
            ("Z", DAY, None, "unknown_aggregate", None),
        ],
    )
    (tmp_path / "own.csv").write_text(f"{CSV_HEADER}\nZ,,[BX.A],,\n")
    day = date(2023, 1, 1)
    custom_scripts_df = scripts.build_requested_scripts(
        spark,
        input_dir,
        csv_path=f"{tmp_path}/own.csv",
        names=["Z"],
        dates=[day],
        warehouse=warehouse,
    )
    assert_result(
        custom_scripts_df, [("Z", day, "[BX.A]", "stored", format_script("A", day))]
    )
    assert collect_by_name(warehouse.read("sql_scripts"), "reporting_date") == {
        "X": DAY,
        "Z": day,
    }
