"""Tests for aggregate families, near-duplicates and spelling suggestions against brute force."""

from collections import Counter, defaultdict
from random import Random

import pytest

from boxtally.operators.ownership import resolve_ultimate_owners
from boxtally.plans.equations import (
    aggregate_families,
    similar_aggregates,
    suggest_box_corrections,
)
from tests import brute_force
from tests.sql_checks import assert_result, table_to_rows, run_sql
from tests.tables import make_equation_rows, write_tables


def write_sum_equations(data_dir, code_sets):
    equations = {
        f"S{i}": "+".join(f"[BX.{code}]" for code in codes)
        for i, codes in enumerate(code_sets)
    }
    return write_tables(data_dir, equations=make_equation_rows(equations))


def load_code_sets(data_dir):
    return {
        eq.name: frozenset(eq.codes) for eq in brute_force.book(data_dir) if eq.codes
    }


def group_aggregates_by_code(code_sets):
    names_by_code = defaultdict(set)
    for name, codes in code_sets.items():
        for code in codes:
            names_by_code[code].add(name)
    return names_by_code


def expected_families(data_dir):
    code_sets = load_code_sets(data_dir)
    names_by_code = group_aggregates_by_code(code_sets)
    rows = []
    while names_by_code:
        frontier, family, box_count = {next(iter(names_by_code))}, set(), 0
        while frontier:
            new_members = names_by_code.pop(frontier.pop()) - family
            family |= new_members
            box_count += 1
            frontier |= {
                code
                for name in new_members
                for code in code_sets[name]
                if code in names_by_code
            }
        family_id = min(family)
        rows += [(name, family_id, len(family), box_count) for name in family]
    return rows


def test_families_match_brute_force(spark, data_dir):
    assert_result(aggregate_families(spark, data_dir), expected_families(data_dir))


def test_long_chain_forms_single_family(spark, tmp_path):
    input_dir = write_sum_equations(
        tmp_path, [*([i, i + 1] for i in range(20_000)), ["alone"]]
    )
    assert_result(aggregate_families(spark, input_dir), expected_families(input_dir))


def test_long_ownership_chain_resolves_to_min_bank_id_in_cycle(spark):
    banks_df = spark.range(200_000).selectExpr(
        "format_string('%06d', id) AS bank",
        "format_string('%06d', if(id < 199999, id + 1, 150000)) AS parent_bank",
    )
    assert resolve_ultimate_owners(banks_df).groupBy("top_bank").count().collect() == [
        ("150000", 200_000)
    ]


def validate_neighbours(spark, data_dir, threshold=0.7):
    """Validate each match and return the actual and expected sets of names with a neighbour."""
    code_sets = {
        name: codes
        for name, codes in load_code_sets(data_dir).items()
        if len(codes) >= 4
    }
    names_by_code = group_aggregates_by_code(code_sets)

    def jaccard_similarity(name, other):
        return len(code_sets[name] & code_sets[other]) / len(
            code_sets[name] | code_sets[other]
        )

    rows = similar_aggregates(spark, data_dir, threshold=threshold).collect()
    for name, other, score in rows:
        assert threshold <= score == jaccard_similarity(name, other) < 1
    actual = {row.aggregate_name for row in rows}
    assert len(actual) == len(rows)
    return actual, {
        name
        for name, codes in code_sets.items()
        if any(
            threshold <= jaccard_similarity(name, other) < 1
            for other in set().union(*map(names_by_code.get, codes))
        )
    }


def test_similar_aggregates(spark, data_dir):
    actual, expected = validate_neighbours(spark, data_dir)
    assert actual == expected != set()


@pytest.mark.parametrize("threshold", [0.7, 0.85])
def test_full_recall_on_small_sets(spark, tmp_path, threshold):
    rng = Random(1)
    input_dir = write_sum_equations(
        tmp_path, [rng.sample(range(18), rng.randint(3, 13)) for _ in range(400)]
    )
    actual, expected = validate_neighbours(spark, input_dir, threshold)
    assert actual == expected
    assert 10 < len(expected) < 380


def test_full_recall_on_heavily_overlapping_sets(spark, tmp_path):
    rng = Random(4)
    code_sets = [rng.sample(range(24), rng.randint(4, 17)) for _ in range(300)]
    actual, expected = validate_neighbours(
        spark, write_sum_equations(tmp_path, code_sets)
    )
    assert actual == expected
    assert 30 < len(expected) < 270


def test_full_recall_on_large_sets_at_threshold(spark, tmp_path):
    rng = Random(2)
    originals = [rng.sample(range(3000), size) for size in [14, 20, 40, 200] * 25]
    subsets = [codes[: -(-7 * len(codes) // 10)] for codes in originals]
    near_duplicates = [[*range(5000, 5030), 6000 + i] for i in range(100)]
    actual, expected = validate_neighbours(
        spark, write_sum_equations(tmp_path, originals + subsets + near_duplicates)
    )
    assert len(expected) == 300
    assert actual == expected


def test_full_recall_on_thousands_of_pairs_at_threshold(spark, tmp_path):
    rng = Random(6)
    originals = [rng.sample(range(1500), size) for size in [10, 20] * 3000]
    subsets = [codes[: 7 * len(codes) // 10] for codes in originals]
    assert (
        similar_aggregates(
            spark, write_sum_equations(tmp_path, originals + subsets)
        ).count()
        == 12_000
    )


def test_full_recall_when_sets_share_large_subset(spark, tmp_path):
    rng = Random(3)
    originals = [[*range(40), *rng.sample(range(100, 3000), 12)] for _ in range(300)]
    near_duplicates = [
        [*codes[:46], *rng.sample(range(100, 3000), 8)] for codes in originals[:50]
    ]
    actual, expected = validate_neighbours(
        spark, write_sum_equations(tmp_path, originals + near_duplicates)
    )
    assert 100 <= len(expected) < 150
    assert actual == expected


def test_dense_input_does_not_shuffle_candidate_pairs(
    spark, tmp_path, settings, shuffled_mb
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    rng = Random(5)
    code_sets = [rng.sample(range(24), 10) for _ in range(1500)]
    actual, expected = validate_neighbours(
        spark, write_sum_equations(tmp_path, code_sets)
    )
    assert actual == expected != set()
    assert shuffled_mb() < 6


def test_suggested_corrections(spark, data_dir):
    def to_ascii_upper(code):
        return code.encode().upper().decode()

    sql = "SELECT box_code FROM box_mapping WHERE box_code IS NOT NULL"
    mapped_codes = {code for (code,) in table_to_rows(run_sql(sql, data_dir))}
    unmapped_counts = Counter(
        code
        for codes in load_code_sets(data_dir).values()
        for code in codes - mapped_codes
    )
    expected = []
    for code, count in unmapped_counts.items():
        distance, nearest = min(
            (
                brute_force.edit_distance(to_ascii_upper(code), to_ascii_upper(other)),
                other,
            )
            for other in mapped_codes
        )
        expected.append(
            (code, count, *((nearest, distance) if distance <= 2 else (None, None)))
        )
    assert_result(suggest_box_corrections(spark, data_dir), expected)
