"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxtally.llm import jobs
from boxtally.llm.lstm_crf import LstmCrf, viterbi_decode
from boxtally.llm.pii import find_pii, fit_pii_tagger, label_by_patterns
from boxtally.llm.pii_patterns import find_pattern_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_random_words,
    make_prose,
)


def reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char in "0123456789"]

    def passes_luhn(digits):
        doubled = [2 * n - 9 if n > 4 else 2 * n for n in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: passes_luhn(extract_digits(m))),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a@.+- ()1é",
    "0255",
    "256",
    "1.2.",
    "a@b.c",
    "@x.y",
    "4111111111111111",
    "+49 30 1234",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_patterns_avoid_excessive_backtracking_on_long_runs():
    assert find_pattern_spans("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1") == []


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    untrained = LstmCrf.untrained(5, 3, 2, 3, rng)
    return LstmCrf(*(rng.normal(0, 0.7, weights.shape) for weights in untrained))


def path_scores(network, symbols):
    scores = network.emissions(symbols)[:, :, 0]
    return {
        path: scores[range(len(path)), path].sum()
        + network.transitions[path[:-1], path[1:]].sum()
        for path in itertools.product(range(3), repeat=len(symbols))
    }


def test_gradient_matches_finite_differences(network):
    symbols = np.array([[0], [3], [4], [3]])
    tags = (0, 1, 2, 2)

    def compute_loss():
        scores = path_scores(network, symbols)
        return np.logaddexp.reduce(list(scores.values())) - scores[tags]

    for weights, gradient in zip(
        network, network.gradient(symbols, np.array(tags)[:, None])
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            weights[index] -= 1e-6


@pytest.mark.parametrize("background", [0, 2, 4])
def test_decode_returns_highest_scoring_path(network, background):
    network.bias[0] += background
    symbols = np.random.default_rng(2).integers(5, size=(5, 30))
    decoded = network.decode(symbols)
    assert (
        decoded == viterbi_decode(network.emissions(symbols), network.transitions)
    ).all()
    for column in range(30):
        scores = path_scores(network, symbols[:, [column]])
        assert tuple(decoded[:, column]) == max(scores, key=scores.get)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    templates = (
        "{}.##@mail#.example.org",
        "1#.##.1##.#",
        "#" * 16,
        "+1 (###) 555-####",
        "",
    )
    digit_templates = (
        template.format(*make_random_words(rng, 1)) for template in templates * 80
    )
    pii_values = (
        re.sub("#", lambda _: str(rng.randrange(10)), template)
        for template in digit_templates
    )
    rows = [
        (n, f"{make_prose(n, 30)} {value} {make_prose(-n, 30)}")
        for n, value in enumerate(pii_values)
    ]
    return fit_pii_tagger(
        label_by_patterns(documents(spark, rows + EDGE_CASE_ROWS, clashing=True))
    )


def test_tagger_detects_pii_missed_by_patterns_without_false_positives(spark, tagger):
    missed_by_patterns = [
        "lee.12[at]mail3.example.org",
        "4111 1111 1111 1112",
        "(212) 555-0147",
    ]
    injected_values = [*missed_by_patterns, "10.0.0.1", "in 2024 for 15.50"]
    rows = [
        (n, f"{make_prose('a', 50)} {value} {make_prose('b', 50)}")
        for n, value in enumerate(injected_values)
    ]
    actual = [
        [
            (span.kind, row.text[span.start : span.end], span.learned)
            for span in row.spans
        ]
        for row in find_pii(documents(spark, rows), tagger).orderBy("doc_id").collect()
    ]
    tagger_spans = [
        [(kind, value, True)]
        for kind, value in zip(("email", "card", "phone"), missed_by_patterns)
    ]
    assert actual == [*tagger_spans, [("ip", "10.0.0.1", False)], []]


def test_detects_full_span_across_window_boundaries(tagger):
    filler = make_prose("filler", 200)
    card = "4111111111111112"
    for suffix in (" " + filler, ""):
        texts = [f"{filler[:offset]} {card}{suffix}" for offset in range(150, 500)]
        assert tagger.find(texts) == [
            [("card", offset + 1, offset + 17)] for offset in range(150, 500)
        ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tagger):
    long_text = make_prose("very long", 200_000) + " 4111111111111112"
    result = find_pii(
        documents(spark, [*EDGE_CASE_ROWS, (1, long_text)], clashing=True), tagger
    )
    spans = [row.spans for row in result.select("spans").collect()]
    assert spans == [[]] * len(EDGE_CASE_ROWS) + [
        [("card", len(long_text) - 16, len(long_text), True)]
    ]
    assert_columns_preserved(result, "spans")


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        find_pii(empty_df, fit_pii_tagger(label_by_patterns(empty_df))).collect() == []
    )


def test_job_reports_code_point_offsets_in_text_order(spark, tmp_path):
    rows = [
        (1, "😀 4111111111111111@x.org 1.2.3.4 300.1.1.1 +1 (212) 555-0147"),
        (2, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pii_row, null_text_row = (
        jobs.find_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    pattern_spans = "email:2:24,card:2:18,ip:25:32,phone:43:60"
    assert pii_row[1:6] == (
        1,
        1,
        1,
        1,
        hashlib.sha256(pattern_spans.encode()).hexdigest(),
    )
    assert set(pattern_spans.split(",")) <= set(pii_row.spans.split(","))
    assert null_text_row[1:] == (0, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0)
