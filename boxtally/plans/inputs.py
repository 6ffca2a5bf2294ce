"""Access to the input tables of a data directory and the derived datasets that jobs use."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from boxtally.functions import notation
from boxtally.operators.definitions import filter_by_name, get_latest_definitions
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping
from boxtally.operators.terms import extract_plain_sum_terms
from boxtally.operators.totals import Totals, filter_reporting_date
from boxtally.scaling import repartition_for_parallelism
from boxtally.sources.tables import CATALOG_PREFIX, read_table, table_path
from boxtally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """Lazily loaded job inputs. ``data_dir`` is a directory or namespace, as in ``read_table``.

    If ``names`` is set, the definitions are filtered to those aggregates.
    """

    spark: SparkSession
    data_dir: str
    names: Sequence[str] | None = None

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def in_catalog(self, warehouse: Warehouse, table_names: Sequence[str]) -> str:
        """Return the tables' catalog namespace, registering them in the warehouse if needed."""
        if str(self.data_dir).startswith(CATALOG_PREFIX):
            return self.data_dir.removeprefix(CATALOG_PREFIX)
        for name in table_names:
            warehouse.register(name, table_path(self.data_dir, name))
        return warehouse.namespace

    @cached_property
    def definitions(self) -> DataFrame:
        """The current definition of each aggregate."""
        equations = self.table("equations")
        if self.names is not None:
            equations = filter_by_name(equations, self.names)
        return repartition_for_parallelism(
            get_latest_definitions(equations), "aggregate_name"
        )

    @cached_property
    def summations(self) -> DataFrame:
        """The current definitions that use no operator other than ``+``."""
        return self.definitions.filter(notation.is_summation("equation"))

    @cached_property
    def mapping(self) -> BoxMapping:
        """The box mapping."""
        return BoxMapping(self.table("box_mapping"))

    @cached_property
    def groups(self) -> BankGroups:
        """The bank groups."""
        return BankGroups(self.table("bank_group_members"))

    @cached_property
    def positions(self) -> DataFrame:
        """All reported positions."""
        return self.table("bank_positions")

    def positions_on(self, reporting_date: date) -> DataFrame:
        """Return the positions for one reporting date."""
        return filter_reporting_date(self.positions, reporting_date)

    def sum_terms(self, *extra_cols: str) -> DataFrame:
        """Return the terms of current plain sums, with ``extra_cols`` from their definitions."""
        return extract_plain_sum_terms(
            self.definitions, self.mapping, self.groups, ("aggregate_name", *extra_cols)
        )

    def totals(self, dates: Sequence[date] | None = None) -> Totals:
        """Compute box totals for the given dates, or for all dates by default."""
        return Totals.of(self.positions, self.mapping, self.groups, dates)
