"""The box-to-cell mapping and its lookup operations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from boxtally.functions import notation
from boxtally.scaling import broadcast_if_fits
from boxtally.schemas import DIMENSIONS

# Technical mapping columns excluded from lookup results.
EXCLUDED_COLUMNS = ("dps",)

# Conservative size estimate for a row containing a full cell.
CELL_BYTES = 1024


def cell_key(dimensions: Sequence[str]) -> Column:
    """Build the composite join key ``cell``. Structs compare null fields as equal."""
    return expr(f"struct({', '.join(dimensions)}) AS cell")


@dataclass(frozen=True)
class BoxMapping:
    """Mapping rows and the dimensions used to join positions to them.

    A *cell* is one combination of dimension values. Null matches only null and is not a
    wildcard; omit a column from ``dimensions`` to ignore it.
    """

    rows: DataFrame
    dimensions: Sequence[str] = DIMENSIONS

    @cached_property
    def size(self) -> int:
        """The number of mapping rows, an upper bound on the box and cell counts."""
        return self.rows.count()

    @property
    def cell(self) -> Column:
        """The ``cell`` join key of a mapping row or a position."""
        return cell_key(self.dimensions)

    def lookup(self, df: DataFrame, copies: int = 1) -> DataFrame:
        """Broadcast a table with at most ``copies`` rows per mapping row if it is small enough."""
        return broadcast_if_fits(df, self.size * copies, CELL_BYTES)

    def codes(self) -> DataFrame:
        """Return the distinct ``box_code`` values."""
        return self.rows.select("box_code").dropna().distinct()

    def cells(self, label: str = "box_code") -> DataFrame:
        """Return the distinct pairs of ``cell`` and non-null ``label``."""
        return (
            self.rows.filter(col(label).isNotNull()).select(self.cell, label).distinct()
        )

    def tag(self, positions: DataFrame, label: str = "box_code") -> DataFrame:
        """Replace each position's dimensions with ``label``, one row per matching box (or form)."""
        keyed = positions.withColumn("cell", self.cell)
        return keyed.join(self.lookup(self.cells(label)), "cell").drop(
            "cell", *self.dimensions
        )

    def overlaps(self) -> DataFrame:
        """Count ``shared_cells`` for each pair of overlapping boxes, including self-pairs."""
        cells = self.cells()
        return (
            cells.join(cells.withColumnRenamed("box_code", "other_box"), "cell")
            .groupBy("box_code", "other_box")
            .agg(count("*").alias("shared_cells"))
        )


def drop_mapping_columns(
    df: DataFrame, exclude: Sequence[str] = EXCLUDED_COLUMNS
) -> DataFrame:
    """Drop technical columns from mapping rows."""
    return df.drop(*exclude)


def extract_referenced_boxes(definitions: DataFrame) -> DataFrame:
    """Return one row per aggregate and distinct ``box_code`` in its equation."""
    codes = array_distinct(notation.box_codes("equation"))
    return definitions.select("aggregate_name", explode(codes).alias("box_code"))


def lookup_box_mapping(definitions: DataFrame, mapping: BoxMapping) -> DataFrame:
    """Look up the mapping rows for every aggregate's referenced boxes in a single join."""
    mapping_rows = drop_mapping_columns(mapping.rows)
    matched = extract_referenced_boxes(definitions).join(
        mapping.lookup(mapping_rows), "box_code"
    )
    return matched.select("aggregate_name", *mapping_rows.columns)


def nest_mapping_rows(
    df: DataFrame, keys: Sequence[str], codes: Column, mapping: BoxMapping
) -> DataFrame:
    """Look up each row's array of ``codes`` in the mapping.

    Returns the ``keys``, the mapping rows as ``result``, the ``boxes_found`` count and the
    ``unmapped`` codes. Array sizes are bounded by the mapping size or the row's code count.
    """
    rows_by_code = (
        drop_mapping_columns(mapping.rows)
        .groupBy("box_code")
        .agg(collect_list(struct("*")).alias("found"))
    )
    unmapped_code = when(col("found").isNull(), col("box_code"))
    return (
        df.select(*keys, explode_outer(array_distinct(codes)).alias("box_code"))
        .join(mapping.lookup(rows_by_code), "box_code", "left")
        .groupBy(*keys)
        .agg(
            sort_array(flatten(collect_list("found"))).alias("result"),
            count("found").alias("boxes_found"),
            sort_array(collect_list(unmapped_code)).alias("unmapped"),
        )
    )


def resolve_mappings(definitions: DataFrame, mapping: BoxMapping) -> DataFrame:
    """Nest mapping rows under each aggregate and report its unmapped boxes in ``error``."""
    nested = nest_mapping_rows(
        definitions, ["aggregate_name"], notation.box_codes("equation"), mapping
    )
    error = concat(lit("unmapped: "), array_join("unmapped", ","))
    return nested.select(
        "aggregate_name",
        (col("boxes_found") + F.size("unmapped")).alias("box_count"),
        "result",
        when(F.size("unmapped") > 0, error).alias("error"),
    )
