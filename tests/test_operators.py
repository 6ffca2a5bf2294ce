"""Test operators on hand-written rows, including options that the standard jobs do not use."""

import json

import pytest

from boxtally.operators import definitions, metadata, tokens
from boxtally.operators.mapping import BoxMapping
from boxtally.plans.inputs import Inputs
from tests.tables import collect_by_name, make_equation_rows, position, write_tables

SINGLE_BOX_TYPE = "single box code Aggregate"

# Per equation: operators, box codes, bank groups, classification and functions.
EXPECTED_METADATA = {
    "[BX.B]LEVEL+[BX.A]LEVEL+[BX.B]": (["+"], ["B", "A", "B"], [], "summation", []),
    "[B.NON-EU][BX.A/1]": ([], ["A/1"], ["NON-EU"], SINGLE_BOX_TYPE, []),
    "-[BX.A]": (["-"], ["A"], [], "subtraction", []),
    "[BX.A]*0.024": (["*"], ["A"], [], "multiplication", []),
    "[BX.A]/[BX.T1.5]": (["/"], ["A", "T1.5"], [], "division", []),
    "[B.Y][BX.A]-0.5*([B.X][BX.B])": (
        ["*", "-"],
        ["A", "B"],
        ["X", "Y"],
        "see execution order",
        [],
    ),
    "flow(größe([BX.A]))": ([], ["A"], [], SINGLE_BOX_TYPE, ["flow", "größe"]),
    "[BX.A]BNFLOW": ([], ["A"], [], SINGLE_BOX_TYPE, ["BTFLOW"]),
    "[bx.A][x[BX.B]": ([], [], [], SINGLE_BOX_TYPE, []),
    None: ([], [], [], SINGLE_BOX_TYPE, []),
}


@pytest.fixture
def book(spark, tmp_path):
    def make_equations_df(*equations):
        input_dir = write_tables(
            tmp_path,
            equations=make_equation_rows({str(text): text for text in equations}),
        )
        return Inputs(spark, input_dir).table("equations")

    return make_equations_df


def test_extracts_equation_metadata(book):
    rows = metadata.extract_equation_metadata(book(*EXPECTED_METADATA)).collect()
    assert {row.original_equation: row[2:7] for row in rows} == EXPECTED_METADATA


def test_equation_parts_preserve_nested_operators_and_escape_lookup_sql(book):
    parts_json = (
        tokens.equation_parts_json(book("0.5 * ([B.G][BX.O'K]LEVEL-2) ?"))
        .first()
        .parsed_dictionary
    )
    lookup_sql = "((SELECT * FROM box_mapping where box_code IN ('O''K'))-2)"
    assert json.loads(parts_json) == {
        "parts": [
            {"part": "0.5", "type": "Constant", "bank": [], "sql": "0.5"},
            {"part": "*", "type": "Operator", "bank": [], "sql": None},
            {
                "part": "([B.G][BX.O'K]LEVEL-2)",
                "type": "ParenthesisExpression",
                "bank": ["G"],
                "sql": lookup_sql,
            },
            {"part": "?", "type": "Unknown", "bank": [], "sql": None},
        ],
        "execution_order": [0, 1, 2, 3],
    }


def test_latest_definition_falls_back_to_max_equation_without_ordering_column(book):
    versions_df = book("[BX.B]", None, "[BX.A]").selectExpr(
        "'X' AS aggregate_name", "equation"
    )
    assert definitions.get_latest_definitions(versions_df).collect() == [
        ("X", "[BX.B]", 3)
    ]


def test_filter_summations_excludes_unprocessed_rows(spark):
    metadata_df = spark.sql(
        """VALUES ('done', array('+'), array('flow')), ('raw', array('+'), NULL)
        AS metadata (aggregate_name, operators, aggfunction)"""
    )
    assert collect_by_name(metadata.filter_summations(metadata_df), "operators") == {
        "done": ["+"]
    }


def test_null_dimension_matches_only_null_unless_excluded_from_join_keys(
    spark, tmp_path
):
    position_rows = [
        position(1, "a", 1),
        position(2, "a", 1, cud=""),
        position(3, "a", 1, cud="x"),
    ]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path,
            box_mapping=[{"box_code": "A", "met": "a"}],
            bank_positions=position_rows,
        ),
    )

    def get_matched_ids(mapping):
        return sorted(
            row.position_id for row in mapping.tag(inputs.positions).collect()
        )

    assert get_matched_ids(inputs.mapping) == [1]
    assert get_matched_ids(BoxMapping(inputs.mapping.rows, ["met"])) == [1, 2, 3]
