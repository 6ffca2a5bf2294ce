"""Tests for mixing data sources according to weight schedules."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from boxtally.llm import jobs
from boxtally.llm.curriculum import (
    WeightSchedule,
    plan_mix,
    allocate_budget,
    build_training_order,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    make_prose,
    words_of,
)


def test_schedule_integral_and_inverse():
    assert WeightSchedule((0, 2)).time_of(np.array([0.25, 1])) == pytest.approx(
        [0.5, 1]
    )
    paused_schedule = WeightSchedule((4, 0, 0, 2, 2), (0, 0.25, 0.5, 0.75, 1))
    assert paused_schedule.integral(np.array([0, 0.25, 0.5, 1])) == pytest.approx(
        [0, 0.5, 0.5, 1.25]
    )
    fractions = np.linspace(0.01, 1, 100)
    assert paused_schedule.integral(
        paused_schedule.time_of(fractions)
    ) == pytest.approx(1.25 * fractions)
    assert [schedule.integral() for schedule in jobs.CURRICULUM] == [5, 2, 1]


@pytest.mark.parametrize("wrong", [((1, -1),), ((1, 1, 1),), ((1, 1), (0, 0.5))])
def test_rejects_invalid_schedules(wrong):
    with pytest.raises(ValueError, match="schedule"):
        WeightSchedule(*wrong)


def test_redistributes_excess_budget_within_caps():
    assert allocate_budget(80, [5, 2, 1], [99, 99, 99]) == [50, 20, 10]
    assert allocate_budget(80, [5, 2, 1], [20, 30, 99]) == [20, 30, 30]
    assert allocate_budget(80, [5, 0, 1], [0, 99, 7]) == [0, 0, 7]


def test_plan_approximates_source_targets_and_is_deterministic(spark):
    sources = ["a"] * 6 + ["B", "é", "é", "é"]
    rows = [(n, make_prose(n, 100 + n % 90), sources[n % 10]) for n in range(600)]
    rows += [*EDGE_CASE_ROWS, (700, "", "empty")]
    docs = documents(spark, rows, clashing=True)
    plan = jobs.plan_curriculum(docs)
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        assert row["size"] == len(words_of(row.text))
        assert row.taken == len(row.positions) * row["size"] <= 2 * row["size"]
        sizes[row.source] += row["size"]
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == len(rows)

    # B and é (weight 5) hit their caps. Sources a and null (weight 2) split the rest evenly.
    half_remainder = (1.5 * sizes.total() - 2 * sizes["B"] - 2 * sizes["é"]) / 2
    targets = {
        "B": 2 * sizes["B"],
        "é": 2 * sizes["é"],
        "a": half_remainder,
        None: half_remainder,
        "empty": 0,
    }
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        deviation = sum(row.taken for row in source_rows) - targets[source]
        assert abs(deviation) <= max(row["size"] for row in source_rows) / 2
    rerun_plan = jobs.plan_curriculum(docs.repartition(5))
    assert collect_row_counts(rerun_plan, "doc_id", "taken") == collect_row_counts(
        plan, "doc_id", "taken"
    )
    assert_columns_preserved(plan, "size", "taken")


def test_training_order_follows_schedules(spark):
    rows = [(n, make_prose(n, 10), ("early", "late")[n % 2]) for n in range(800)]
    schedules = {"early": WeightSchedule((2, 0)), "late": WeightSchedule((0, 2))}
    docs = documents(spark, rows)
    plan = plan_mix(docs, lambda _, name: schedules[name], budget=2, max_repeats=3)
    ordered_rows = build_training_order(plan).collect()
    late_counts = [
        sum(row.source == "late" for row in ordered_rows[i : i + 400])
        for i in range(0, 1600, 400)
    ]
    assert late_counts == pytest.approx([50, 150, 250, 350], abs=1)
    assert [row.position for row in ordered_rows] == pytest.approx(
        range(5, 16_000, 10), abs=10
    )
    first_epoch_ids = [row.doc_id for row in ordered_rows if row.source == "early"][
        :400
    ]
    assert len(set(first_epoch_ids)) == 400


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_yields_empty_training_order(spark, rows):
    plan = jobs.plan_curriculum(documents(spark, rows))
    assert collect_row_counts(plan, "target", "taken") == Counter([(0, 0)] * len(rows))
    assert build_training_order(plan).collect() == []
