"""Column-wise matching, which reproduces how a generated script selects positions.

A script combines the values within a dimension with OR, and the dimensions with AND. A filter for
the cells (a, x) and (b, y) therefore also matches (a, y), which the equation does not reference.

A *filter* is a row with an ``admitted`` column that holds, for each dimension in order, the array
of allowed SQL literals, or null if the dimension is unrestricted. Filters are matched against the
distinct reported cells rather than against positions, and amounts are summed per cell.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from boxtally.functions import sql_text
from boxtally.functions.columns import money_difference, money_sum
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import CELL_BYTES, BoxMapping, cell_key
from boxtally.scaling import (
    broadcast_if_fits,
    checkpoint_to_shared_folder,
    fits_broadcast,
    many_to_many_join,
    skew_safe_join,
)

# Usable bits in a bigint, excluding the sign bit.
_WORD_BITS = 63


class ReportedCells:
    """Distinct cells in a set of positions, keyed by ``cell_id``, with an inverted value index."""

    def __init__(self, positions: DataFrame, dimensions: Sequence[str]):
        self._positions = positions.withColumn("cell", cell_key(dimensions))
        self._dimensions = dimensions
        literals = transform(array("cell.*"), sql_text.literal)
        self.cells = checkpoint_to_shared_folder(
            self._positions.groupBy("cell")
            .agg(
                count("*").alias("position_rows"),
                F.sum("position_value").alias("total"),
            )
            .withColumns(
                {"cell_id": monotonically_increasing_id(), "literals": literals}
            )
        )
        self._index = self.cells.select(
            "cell_id", posexplode("literals").alias("anchor", "value")
        )
        selectivity_stats = (
            self._index.groupBy("anchor", "value")
            .count()
            .groupBy("anchor")
            .agg(
                F.sum(F.pow("count", 2)).alias("collisions"),
                F.sum("count").alias("cells"),
            )
            .collect()
        )
        ranked_stats = sorted(
            selectivity_stats, key=lambda row: (row.collisions, row.anchor)
        )
        self._most_selective_first = [row.anchor for row in ranked_stats] or range(
            len(dimensions)
        )
        self.size = ranked_stats[0].cells if ranked_stats else 0

    def lookup(self, *columns: str) -> DataFrame:
        """Return ``cell_id`` and the given columns as a lookup table, broadcast if small enough."""
        return broadcast_if_fits(
            self.cells.select("cell_id", *columns), self.size, CELL_BYTES
        )

    def positions(self) -> DataFrame:
        """Return the positions with their ``cell_id``."""
        return self._positions.join(self.lookup("cell"), "cell").drop("cell")

    def match(self, filters: DataFrame) -> DataFrame:
        """Join each filter to the ``cell_id``, ``position_rows`` and ``total`` of matching cells.

        An equi-join on the filter's most selective dimension finds candidates, which are then
        checked against the other dimensions. A filter that restricts no dimension returns no rows.
        """
        anchor_cases = " ".join(
            f"WHEN admitted[{i}] IS NOT NULL THEN {i}"
            for i in self._most_selective_first
        )
        match_condition = " AND ".join(
            f"coalesce(array_contains(admitted[{i}], literals[{i}]), true)"
            for i in self._most_selective_first
        )
        index = broadcast_if_fits(self._index, self.size * len(self._dimensions))
        return (
            filters.withColumn("anchor", expr(f"CASE {anchor_cases} END"))
            .withColumn("value", explode(get("admitted", "anchor")))
            .join(index, ["anchor", "value"])
            .join(self.lookup("literals", "position_rows", "total"), "cell_id")
            .filter(match_condition)
            .drop("admitted", "anchor", "value", "literals")
        )


def collect_dimension_values(
    boxes: DataFrame,
    mapping: BoxMapping,
    value_expr: Callable[[str], str],
    *extra_aggs: Column,
    key: str = "aggregate_name",
) -> DataFrame:
    """Collect the distinct values of each aggregate's cells into one array column per dimension.

    ``boxes`` has the ``key`` column and ``box_code``. ``value_expr`` returns the SQL expression for
    a dimension's values, which is evaluated once per mapping row rather than once per aggregate.
    """
    fields_sql = ", ".join(
        f"{value_expr(name)} AS {name}" for name in mapping.dimensions
    )
    cells = (
        mapping.cells()
        .select("box_code", "cell.*")
        .selectExpr("box_code", f"struct({fields_sql}) AS cell")
    )
    return (
        _collect_cells(boxes, cells, mapping.size, key, extra_aggs)
        .selectExpr(
            "*",
            *(f"array_distinct(cells.{name}) AS {name}" for name in mapping.dimensions),
        )
        .drop("cells")
    )


def _collect_cells(
    boxes: DataFrame,
    cells: DataFrame,
    max_cells: int,
    key: str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Group ``boxes`` by ``key``, collecting their ``cells`` and computing ``extra_aggs``.

    Collecting sorts its input, and a cell is several times wider than a term. If the cells are
    small enough to broadcast, only their indices are collected and then resolved to cells.
    """
    if not fits_broadcast(boxes.sparkSession, max_cells * CELL_BYTES):
        grouped = boxes.join(cells, "box_code").groupBy(key)
        return grouped.agg(collect_list("cell").alias("cells"), *extra_aggs)
    cell_array_df = cells.agg(
        sort_array(collect_list(struct("box_code", "cell"))).alias("mapped")
    )
    cell_indices = cell_array_df.select(
        posexplode("mapped.box_code").alias("cell_no", "box_code")
    )
    # The array is referenced only once, so Spark inlines the subquery and avoids a copy per row.
    return (
        boxes.join(broadcast(cell_indices), "box_code")
        .groupBy(key)
        .agg(collect_list("cell_no").alias("cell_nos"), *extra_aggs)
        .withColumn("mapped", cell_array_df.select("mapped.cell").scalar())
        .withColumn(
            "cells", expr("transform(array_distinct(cell_nos), at -> mapped[at])")
        )
        .drop("cell_nos", "mapped")
    )


def explode_dimension_values(boxes: DataFrame, mapping: BoxMapping) -> DataFrame:
    """Return one row per aggregate, dimension and distinct cell value, including null."""
    map_entries_sql = ", ".join(f"'{name}', {name}" for name in mapping.dimensions)
    return (
        collect_dimension_values(boxes, mapping, lambda name: name)
        .selectExpr(
            "aggregate_name", f"explode(map({map_entries_sql})) AS (dimension, values)"
        )
        .select(
            "aggregate_name", "dimension", explode("values").alias("dimension_value")
        )
    )


def build_columnwise_filters(
    terms: DataFrame, mapping: BoxMapping, key: str = "aggregate_name"
) -> DataFrame:
    """Build the filter for each aggregate in ``terms``, with the ``bank_groups`` it references."""
    bank_groups = sort_array(collect_set("bank_group")).alias("bank_groups")
    dimension_values = collect_dimension_values(
        terms, mapping, sql_text.literal_expression, bank_groups, key=key
    )
    return dimension_values.select(
        key, "bank_groups", array(*mapping.dimensions).alias("admitted")
    )


def match_positions_columnwise(
    terms: DataFrame, positions: DataFrame, mapping: BoxMapping, groups: BankGroups
) -> DataFrame:
    """Return every ``cell`` matching each aggregate's filter, with ``position_rows`` and ``total``.

    An aggregate that references bank groups matches only banks in at least one of those groups.
    """
    reported_cells = ReportedCells(positions, mapping.dimensions)
    filters = checkpoint_to_shared_folder(build_columnwise_filters(terms, mapping))
    amounts = _sum_matched_amounts(filters, reported_cells, groups)
    return amounts.join(reported_cells.lookup("cell"), "cell_id").drop("cell_id")


def sum_positions_columnwise(
    terms: DataFrame, positions: DataFrame, mapping: BoxMapping, groups: BankGroups
) -> DataFrame:
    """Return ``matched_rows`` and ``aggregate_result`` for each aggregate's column-wise filter."""
    reported_cells = ReportedCells(positions, mapping.dimensions)
    filters = checkpoint_to_shared_folder(build_columnwise_filters(terms, mapping))
    return (
        _sum_matched_amounts(filters, reported_cells, groups)
        .unionByName(filters.select("aggregate_name"), allowMissingColumns=True)
        .groupBy("aggregate_name")
        .agg(
            zeroifnull(F.sum("position_rows")).alias("matched_rows"),
            money_sum("total").alias("aggregate_result"),
        )
    )


def _build_group_bitmask(group_names: Sequence[str], array_col: str) -> Column:
    """Encode which ``group_names`` appear in ``array_col`` as a bitmask: a struct of bigints."""
    bits = [
        when(array_contains(array_col, name), 1 << i % _WORD_BITS)
        .otherwise(0)
        .cast("bigint")
        for i, name in enumerate(group_names)
    ]
    offsets = range(0, max(len(group_names), 1), _WORD_BITS)
    words = (sum(bits[offset : offset + _WORD_BITS], lit(0)) for offset in offsets)
    return struct(*(word.alias(f"word_{i}") for i, word in enumerate(words)))


def _sum_matched_amounts(
    filters: DataFrame, reported_cells: ReportedCells, groups: BankGroups
) -> DataFrame:
    """Return the row count and total per aggregate and matched cell.

    For aggregates with bank groups, banks with identical memberships are pre-aggregated. Each
    distinct group set is then summed once per cell, however many aggregates use it. Group sets and
    memberships are joined in the task that aggregates them, so the joined rows are never shuffled.
    """
    group_names = sorted(name for (name,) in groups.names().collect())
    agg_exprs = (
        F.sum("position_rows").alias("position_rows"),
        F.sum("total").alias("total"),
    )
    membership_totals = (
        reported_cells.positions()
        .groupBy("cell_id", "bank")
        .agg(count("*").alias("position_rows"), F.sum("position_value").alias("total"))
        .join(
            groups.by_bank().withColumn(
                "member_of", _build_group_bitmask(group_names, "member_of")
            ),
            "bank",
        )
        .groupBy("cell_id", "member_of")
        .agg(*agg_exprs)
    )
    keys = ["cell_id", "bank_groups"]
    group_filters = filters.filter("size(bank_groups) > 0").withColumn(
        "bank_groups", _build_group_bitmask(group_names, "bank_groups")
    )
    matched_cells = checkpoint_to_shared_folder(
        reported_cells.match(group_filters).select("aggregate_name", *keys)
    )
    distinct_keys = checkpoint_to_shared_folder(matched_cells.select(*keys).distinct())
    word_cols = distinct_keys.select("bank_groups.*").columns
    group_set_totals = (
        many_to_many_join(
            distinct_keys, membership_totals, ["cell_id"], spread_by="bank_groups"
        )
        .filter(
            " OR ".join(
                f"(bank_groups.{word} & member_of.{word}) != 0" for word in word_cols
            )
        )
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    restricted = skew_safe_join(
        matched_cells, group_set_totals, keys, spread_by="aggregate_name"
    )
    unrestricted = reported_cells.match(filters.filter("size(bank_groups) = 0"))
    return unrestricted.drop("bank_groups").unionByName(restricted.drop("bank_groups"))


def compare_match_modes(
    terms: DataFrame, positions: DataFrame, mapping: BoxMapping
) -> DataFrame:
    """Reconcile the exact and column-wise results of each aggregate that has no bank group.

    ``extra_amount`` comes from cells outside the aggregate's boxes, which only the column-wise
    filter matches. ``repeated_amount`` comes from cells that the equation counts more than once.
    """
    reported_cells = ReportedCells(positions, mapping.dimensions)
    terms = terms.filter("NOT names_group")
    exact_results = (
        terms.join(
            mapping.lookup(mapping.cells().join(reported_cells.cells, "cell")),
            "box_code",
            "left",
        )
        .groupBy("aggregate_name", "cell_id")
        .agg(F.sum("total").alias("as_written"), F.max("total").alias("once"))
        .groupBy("aggregate_name")
        .agg(
            money_sum("as_written").alias("exact_result"),
            money_sum("once").alias("own_cells"),
        )
    )
    columnwise_results = (
        reported_cells.match(
            checkpoint_to_shared_folder(build_columnwise_filters(terms, mapping))
        )
        .groupBy("aggregate_name")
        .agg(money_sum("total").alias("columnwise_result"))
    )
    return exact_results.join(columnwise_results, "aggregate_name", "left").select(
        "aggregate_name",
        "exact_result",
        "columnwise_result",
        money_difference("columnwise_result", "own_cells").alias("extra_amount"),
        money_difference("exact_result", "own_cells").alias("repeated_amount"),
    )
