"""Find near-duplicate aggregates, whose sets of boxes are similar but not identical.

Sets are deduplicated, then compared by Jaccard similarity. Candidates come from prefix filtering:
with codes ordered from rare to common, similar sets share some of their first few codes (Xiao,
Wang, Lin and Yu, 2008). Codes have low cardinality, so the inverted index is keyed by pairs of
prefix codes. By the pigeonhole principle, two of the first k + 1 shared codes must fall into the
same one of k hash buckets (``classes``), so there are no false negatives at any set size.

Each set is first compared with the adjacent one in the index, which matches large clusters of
near-duplicates in linear time. Only unmatched sets are then compared with all their candidates.
Index entries include their sets, so a candidate pair is verified in the task that generates it and
is never shuffled.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from boxtally.functions import notation
from boxtally.functions.columns import evaluate_once, sorted_distinct
from boxtally.scaling import (
    checkpoint_to_shared_folder,
    many_to_many_join,
    get_shuffle_partitions,
    skew_safe_join,
)

# Larger sets use more hash buckets, keeping the number of same-bucket pairs close to the set size.
_CODES_PER_CLASS = 16


def similar_aggregates(
    definitions: DataFrame, threshold: float = 0.7, min_boxes: int = 4
) -> DataFrame:
    """Return one neighbour for each aggregate that has one.

    A neighbour has a different set of boxes with a Jaccard similarity of at least ``threshold``.
    Similarities are exact, and no aggregate with a neighbour is missed.
    """
    if not 0.5 <= threshold < 1:
        raise ValueError("The threshold must be at least 0.5 and below 1.")
    codes = sorted_distinct(notation.box_codes("equation"))
    aggregates = checkpoint_to_shared_folder(
        definitions.select("aggregate_name", codes.alias("codes"))
    )
    aggregates = aggregates.filter(size("codes") >= max(min_boxes, 1))
    code_sets = checkpoint_to_shared_folder(
        aggregates.groupBy("codes")
        .agg(F.min("aggregate_name").alias("name"))
        .orderBy("name")
        .withColumn("number", monotonically_increasing_id())
    )
    profiles = checkpoint_to_shared_folder(
        _build_set_profiles(code_sets, Fraction(str(threshold)))
    )
    index = _index(profiles)

    salt = pmod(F.hash("name"), lit(get_shuffle_partitions(index)))
    window = Window.partitionBy("key", salt).orderBy("entry.size", "entry.number")
    adjacent_matches = checkpoint_to_shared_folder(
        _find_nearest_neighbours(
            index.withColumn("other", lag("entry").over(window)), threshold
        )
    )
    unmatched_index = _index(profiles.join(adjacent_matches, "number", "left_anti"))
    candidates = many_to_many_join(
        index,
        unmatched_index.selectExpr("key", "entry AS other"),
        ["key"],
        spread_by="name",
    )
    best_matches = (
        adjacent_matches.unionByName(_find_nearest_neighbours(candidates, threshold))
        .groupBy("number")
        .agg(F.max("nearest").alias("nearest"))
        .select("number", "nearest.*")
        .join(
            code_sets.selectExpr("number AS neighbour", "name AS similar_name"),
            "neighbour",
        )
        .join(code_sets, "number")
        .select("codes", "similar_name", "similarity")
    )
    return skew_safe_join(
        aggregates, best_matches, ["codes"], spread_by="aggregate_name"
    ).select("aggregate_name", "similar_name", "similarity")


def _build_set_profiles(code_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each set's code ``ids`` and its ``postings``, one per same-bucket pair of prefix codes.

    Two sets are matched using the bucket count of the smaller one. A posting's ``reach`` is an
    upper bound on their overlap.
    """

    def bucket_count_sql(size_col: str) -> str:
        return f"greatest(shiftleft(1, length(bin({size_col})) - 1) DIV {_CODES_PER_CLASS}, 1)"

    codes = code_sets.selectExpr(
        "number", "name", "size(codes) AS size", "explode(codes) AS code"
    )
    vocabulary = checkpoint_to_shared_folder(
        codes.groupBy("code").count().withColumn("id", monotonically_increasing_id())
    )
    set_window = Window.partitionBy("number")
    prefix_filter_cols = {
        "remains": row_number().over(set_window.orderBy(desc("count"), "code")),
        "needed": expr(
            f"(size * {threshold.numerator}L - 1) DIV {threshold.denominator} + 1"
        ),
    }
    codes_with_counts = skew_safe_join(
        codes, vocabulary, ["code"], "number", max_rows=vocabulary.count()
    )
    bucket_counts = f"array_distinct(array({bucket_count_sql('size')}, {bucket_count_sql('needed')}))"
    key = "xxhash64(classes, first.code, last.code)"
    posting = expr(f"struct({key} AS key, last.remains + classes AS reach)")
    postings = (
        codes_with_counts.withColumns(prefix_filter_cols)
        .withColumn("classes", expr(f"explode({bucket_counts})"))
        .filter("remains + classes >= needed")
        .groupBy("number", "size", "needed", "classes", pmod(F.hash("code"), "classes"))
        .agg(sort_array(collect_list(struct("remains", "code"))).alias("rare"))
        .selectExpr("*", "posexplode(rare) AS (place, last)")
        # When the minimum overlap is one code, each code is also paired with itself.
        .selectExpr(
            "*", "explode(slice(rare, place + if(needed > 1, 2, 1), size)) AS first"
        )
        .groupBy("number")
        .agg(collect_list(posting).alias("postings"))
    )
    encoded_sets = codes_with_counts.groupBy("number", "name", "size").agg(
        sort_array(collect_list("id")).alias("ids"),
        # Each code flips one bit, so Hamming distance is a lower bound on the symmetric difference.
        bit_xor(expr("shiftleft(1L, pmod(xxhash64(code), 64)::int)")).alias("bits"),
    )
    return encoded_sets.join(postings, "number")


def _index(profiles: DataFrame) -> DataFrame:
    """Build the inverted index from each posting's ``key`` to its set's ``name`` and ``entry``."""
    return profiles.select("*", inline("postings")).selectExpr(
        "name", "key", "struct(size, number, reach, bits, ids) AS entry"
    )


def _find_nearest_neighbours(pairs: DataFrame, threshold: float) -> DataFrame:
    """Find each set's ``nearest`` neighbour among ``entry``/``other`` pairs, in both directions."""
    size_sum = "(entry.size + other.size)"
    bitmap_bound = f"({size_sum} - bit_count(entry.bits ^ other.bits)) DIV 2"
    max_overlap = (
        f"least(entry.size, other.size, entry.reach, other.reach, {bitmap_bound})"
    )
    # Allow for floating-point error, so only the final filter decides pairs at the threshold.
    meets_min_overlap = f">= {size_sum} * {threshold / (1 + threshold)}D - 1e-6"
    # As a separate filter, this cheap bound check could be reordered to run after the intersection.
    is_candidate = expr(
        f"{max_overlap} {meets_min_overlap} AND entry.number != other.number"
    )
    overlap = when(is_candidate, size(array_intersect("entry.ids", "other.ids")))
    symmetric_pairs = "stack(2, entry.number, other.number, other.number, entry.number)"
    return (
        pairs.withColumn("shared", overlap)
        .filter(f"shared {meets_min_overlap}")
        .select(
            "entry",
            "other",
            evaluate_once(similarity=expr(f"shared / ({size_sum} - shared)")),
        )
        .filter(col("similarity") >= threshold)
        .selectExpr(f"{symmetric_pairs} AS (number, neighbour)", "similarity")
        # Pre-aggregate: a numeric max uses hash aggregation, but a struct max would sort all pairs.
        .groupBy("number", "similarity")
        .agg(F.max("neighbour").alias("neighbour"))
        .groupBy("number")
        .agg(F.max(struct("similarity", "neighbour")).alias("nearest"))
    )
