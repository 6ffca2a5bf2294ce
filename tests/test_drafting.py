"""Tests for drafting SQL scripts with an LLM. The model, its replies and the API key are fake."""

import io
import json
import re
from collections import Counter
from http.client import IncompleteRead
from urllib.error import HTTPError

import pytest

from boxtally.plans.scripts import (
    draft_scripts_with_model,
    render_lookup_scripts,
    run_model_route,
)
from boxtally.plans.steps import render_filter_scripts
from boxtally.sources import chat_model
from tests.edge_tables import SUM_QUERY_PREFIX
from tests.sql_checks import assert_result
from tests.tables import (
    DAY,
    RECEIVED_AT,
    make_box_mapping_rows,
    collect_by_name,
    make_equation_rows,
    write_tables,
)


def test_summations_use_rule_based_drafts_without_model(spark, edge_dir):
    drafts_df = draft_scripts_with_model(spark, edge_dir)
    expected_outcomes = {
        ("rule", "no_model"),
        (None, "no_box"),
        (None, "no_mapped_box"),
    }
    assert set(drafts_df.select("drafted_by", "error").collect()) == expected_outcomes
    filters = collect_by_name(render_filter_scripts(spark, edge_dir), "sql_query")
    lookups = collect_by_name(render_lookup_scripts(spark, edge_dir), "sql_query")
    assert (
        collect_by_name(drafts_df.filter("prompt_stage = 'lookup'"), "sql_query")
        == lookups
    )
    assert collect_by_name(
        drafts_df.filter("prompt_stage = 'filter'"), "sql_query"
    ) == {name: filters.get(name) for name in lookups}


def test_stores_drafts_as_scripts_and_retries_only_failed_calls(
    spark, tmp_path, warehouse
):
    call_log_path = tmp_path / "calls"

    def fake_model(prompt):
        code = re.search(r"\[BX\.(\w+)", prompt)[1]
        with call_log_path.open("a") as log:
            log.write(f"{code}\n")
        if code == "CUT":
            raise IncompleteRead(b"")
        if code == "SHY":
            return "I cannot help with that."
        if '"met":"A","cud":null' in prompt:
            return "Here it is:\nSELECT * FROM bank_positions WHERE met = 'A'; Anything else?"
        return "SELECT * FROM box_mapping WHERE box_code IN ('A', 'OTHER');"

    def run_job():
        return draft_scripts_with_model(
            spark,
            input_dir,
            names=codes[:3],
            model=fake_model,
            concurrent_calls=2,
            warehouse=warehouse,
        )

    codes = ("A", "CUT", "SHY", "UNASKED")
    input_dir = write_tables(
        tmp_path,
        equations=make_equation_rows({c: f"[BX.{c}]" for c in codes}),
        box_mapping=make_box_mapping_rows(*codes),
    )
    drafts = {row[:2]: row[2:] for row in run_job().collect()}
    format_fallback_sql = "SELECT * FROM box_mapping WHERE box_code IN ('{}');".format
    assert drafts["A", "filter"] == (
        "SELECT * FROM bank_positions WHERE met = 'A';",
        "model",
        None,
    )
    assert drafts["CUT", "lookup"][:2] == (format_fallback_sql("CUT"), "rule")
    assert drafts["CUT", "lookup"][2].startswith("IncompleteRead")
    assert drafts["SHY", "lookup"] == (
        format_fallback_sql("SHY"),
        "rule",
        "no_statement",
    )
    scripts_df = warehouse.read("sql_scripts")
    assert collect_by_name(scripts_df, "drafted_by") == {
        "A": "model",
        "CUT": "rule",
        "SHY": "rule",
    }
    assert (
        collect_by_name(scripts_df, "sql_query")["A"]
        == f"{SUM_QUERY_PREFIX}met = 'A' AND REPORTING_DATE = '{DAY}'"
    )
    run_job()
    assert Counter(call_log_path.read_text().split()) == {"A": 2, "SHY": 2, "CUT": 4}


def test_recorded_replies_are_validated_against_their_lookups(
    spark, tmp_path, warehouse
):
    def make_reply(reply_id, stage, statements):
        names, queries = zip(*statements)
        return {
            "reply_id": reply_id,
            "prompt_stage": stage,
            "prompt_version": reply_id,
            "replied_at": RECEIVED_AT,
            "aggregate_names": names,
            "reply_text": "\n".join(queries),
        }

    format_lookup = "SELECT * FROM box_mapping WHERE box_code IN ({});".format
    format_filter = "SELECT * FROM bank_positions WHERE {};".format
    equations = dict.fromkeys(
        ("good", "narrow", "empty", "odd", "silent"), "[BX.A]+[BX.B]"
    )
    valid_lookup = format_lookup("'A', 'B'")
    valid_predicate = "met IN ('A', 'B') AND cud IS NULL"
    lookups = [
        ("good", valid_lookup),
        ("narrow", valid_lookup),
        ("empty", format_lookup("'Z'")),
        ("odd", "SELECT 1;"),
    ]
    filters = [
        (name, format_filter(valid_predicate)) for name in ("good", "empty", "odd")
    ]
    replies = [
        make_reply(1, "lookup", lookups),
        make_reply(2, "filter", [("narrow", format_filter(valid_predicate))]),
        make_reply(
            3,
            "filter",
            [
                *filters,
                ("narrow", format_filter("met = 'A'")),
                ("good", format_filter("oops")),
            ],
        ),
    ]
    input_dir = write_tables(
        tmp_path,
        equations=make_equation_rows(equations),
        box_mapping=make_box_mapping_rows(*"AAB"),
        model_replies=replies,
    )
    format_script = f"{SUM_QUERY_PREFIX}{{}} AND REPORTING_DATE = '{DAY}'".format
    assert_result(
        run_model_route(spark, input_dir, warehouse=warehouse),
        [
            ("good", 3, format_script(valid_predicate), True),
            ("narrow", 3, format_script("met = 'A'"), False),
            ("empty", 0, format_script(valid_predicate), False),
            ("odd", None, format_script(valid_predicate), False),
            ("silent", None, None, False),
        ],
    )
    scripts_df = warehouse.read("sql_scripts").select(
        "aggregate_name", "prompt_version", "created_at"
    )
    assert_result(scripts_df, [("good", 3, RECEIVED_AT)])
    prompts = collect_by_name(
        warehouse.read("script_drafts").filter("prompt_stage = 'filter'"), "prompt"
    )
    assert prompts["odd"].endswith("not_runnable") and "dps" not in prompts["good"]


@pytest.fixture
def endpoint(monkeypatch):
    """Mock the HTTP endpoint to return the given status codes in order and record requests."""

    def mock_responses(*statuses):
        requests = []

        def fake_urlopen(request, timeout):
            requests.append(request)
            if (status := statuses[len(requests) - 1]) != 200:
                raise HTTPError(request.full_url, status, "refused", {}, None)
            return io.StringIO('{"choices": [{"message": {"content": "reply"}}]}')

        monkeypatch.setattr(chat_model.request, "urlopen", fake_urlopen)
        monkeypatch.setattr(chat_model.time, "sleep", lambda _: None)
        return requests

    return mock_responses


def test_client_retries_transient_http_errors(endpoint, monkeypatch):
    monkeypatch.setenv("MODEL_KEY", "made-up")
    requests = endpoint(429, 503, 200)
    assert (
        chat_model.ChatModel("https://model.invalid/chat", "drafter", "MODEL_KEY")(
            "prompt"
        )
        == "reply"
    )
    assert requests[2].get_header("Authorization") == "Bearer made-up"
    assert json.loads(requests[2].data)["messages"] == [
        {"role": "user", "content": "prompt"}
    ]


def test_client_does_not_retry_unauthorized_request(endpoint):
    requests = endpoint(401)
    with pytest.raises(HTTPError):
        chat_model.ChatModel("https://model.invalid/chat", "drafter")("prompt")
    assert len(requests) == 1
