"""Rule-based SQL script rendering and version tracking for the append-only script table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    format_string,
    lit,
    max_by,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from boxtally.functions import notation, sql_text
from boxtally.functions.sql_text import MAPPING_TABLE, MEASURE, POSITIONS_TABLE
from boxtally.operators.columnwise import collect_dimension_values
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping
from boxtally.operators.terms import (
    extract_plain_sum_terms,
    extract_signed_terms,
    with_computable,
)

# Templates for a finalized script: its select list and the predicates appended to it.
SUM_FORMAT = "SELECT SUM({measure}) as aggregate_result"
DATE_FORMAT = " AND REPORTING_DATE = '%s'"
BANKS_FORMAT = " AND BANK IN ( {banks})"

# Sums signed terms exactly. It runs unchanged on Spark and on DuckDB.
_SIGNED_SUM_FORMAT = """\
SELECT SUM(t.sign * p.{measure}) AS aggregate_result
FROM (
  SELECT DISTINCT r.term, r.sign, r.bank_group, {cell}
  FROM (VALUES %s) AS r (term, sign, bank_group, box_code)
  JOIN {mapping} AS m ON m.box_code = r.box_code
) AS t
JOIN {positions} AS p ON {same_cell}
LEFT JOIN (SELECT DISTINCT bank_group, bank FROM bank_group_members) AS g
  ON g.bank_group = t.bank_group AND g.bank = p.bank
WHERE p.reporting_date = DATE '{day}' AND (t.bank_group IS NULL OR g.bank IS NOT NULL)"""


def render_lookup_scripts(metadata: DataFrame, table: str = MAPPING_TABLE) -> DataFrame:
    """Add a ``sql_query`` that looks up the row's distinct ``box_codes``; null if it has none."""
    codes = array_join(transform(array_distinct("box_codes"), sql_text.literal), ", ")
    statement = format_string(
        "SELECT * FROM %s WHERE box_code IN (%s);", lit(table), codes
    )
    return metadata.withColumn("sql_query", when(size("box_codes") > 0, statement))


def render_filter_scripts(
    boxes: DataFrame, mapping: BoxMapping, table: str = POSITIONS_TABLE
) -> DataFrame:
    """Render a column-wise position filter as ``sql_query`` per aggregate with a mapped box."""

    def build_sortable_predicate(name: str) -> str:
        operator = f"if({name} IS NULL, ' IS ', ' = ')"
        predicate = (
            f"'{name.upper()}' || {operator} || {sql_text.literal_expression(name)}"
        )
        return f"struct({name} IS NULL AS last, {name} AS value, {predicate} AS test)"

    or_clauses = (
        f"array_join(sort_array({name}).test, ' OR ')" for name in mapping.dimensions
    )
    where_clause = expr(f"concat_ws(') AND (', {', '.join(or_clauses)})")
    statement = format_string("SELECT * FROM %s WHERE (%s);", lit(table), where_clause)
    predicates = collect_dimension_values(boxes, mapping, build_sortable_predicate)
    return predicates.select("aggregate_name", statement.alias("sql_query"))


def finalize_scripts(
    scripts: DataFrame,
    day: date | Column,
    banks: Sequence[str],
    measure: str = MEASURE,
    *,
    every_select: bool = False,
) -> DataFrame:
    """Rewrite each ``sql_query`` filter as a sum with a date predicate. Nulls are preserved.

    Scripts whose ``original_equation`` references a bank group are restricted to ``banks``, if any
    are given. Unless ``every_select`` is set, only the leading ``SELECT *`` is rewritten, so that
    quoted values stay intact.
    """
    body = regexp_replace("sql_query", r";\s*+\z", "")
    fragments = split(body, r"SELECT \*" if every_select else r"^\s*+SELECT\s++\*")
    bank_literals = ",".join("'" + bank.replace("'", "''") + "'" for bank in banks)
    bank_filter = BANKS_FORMAT.format(banks=bank_literals) if banks else ""
    script = concat(
        array_join(fragments, SUM_FORMAT.format(measure=measure)),
        format_string(DATE_FORMAT, lit(day).cast("string")),
        when(
            size(notation.bank_groups("original_equation")) > 0, bank_filter
        ).otherwise(""),
    )
    return scripts.withColumn("sql_query", script)


def render_requested_scripts(
    requests: DataFrame,
    metadata: DataFrame,
    mapping: BoxMapping,
    groups: BankGroups,
    banks: Sequence[str],
) -> DataFrame:
    """Return each distinct (name, date) request's ``status`` and, for a plain sum, its script.

    Each aggregate's filter is rendered once, regardless of how many dates are requested.
    """
    requested_defs = metadata.join(requests, "aggregate_name", "left_semi").selectExpr(
        "aggregate_name",
        "original_equation",
        "original_equation AS equation",
        "true AS defined",
    )
    filters = render_filter_scripts(
        extract_plain_sum_terms(requested_defs, mapping, groups), mapping
    )
    drafts = requests.join(requested_defs, "aggregate_name", "left").join(
        filters, "aggregate_name", "left"
    )
    status = (
        "nvl2(sql_query, 'stored', nvl2(defined, 'not_plain_sum', 'unknown_aggregate'))"
    )
    return finalize_scripts(drafts, col("reporting_date"), banks).selectExpr(
        "aggregate_name",
        "reporting_date",
        "original_equation",
        f"{status} AS status",
        "sql_query",
    )


def stamp_reporting_date(df: DataFrame, day: date) -> DataFrame:
    """Set ``reporting_date`` to a date literal."""
    return df.withColumn("reporting_date", lit(day))


def render_subtraction_scripts(
    definitions: DataFrame,
    mapping: BoxMapping,
    groups: BankGroups,
    day: date,
    measure: str = MEASURE,
) -> DataFrame:
    """Return a script and the added and subtracted boxes for each equation that uses only ``-``.

    A column-wise filter cannot subtract, so the script lists signed terms and matches whole cells.
    An equation that is not computable or contains a number is not ``valid`` and gets nulls.
    """
    subtractions = definitions.filter(notation.operators("equation") == lit(["-"]))
    validated = with_computable(
        subtractions, mapping, groups, notation.has_only_references("equation")
    )
    sorted_terms = sort_array(
        collect_list(struct("pos", "sign", "bank_group", "box_code"))
    )
    terms = (
        extract_signed_terms(validated.filter("computable"))
        .groupBy("aggregate_name")
        .agg(sorted_terms.alias("terms"))
    )

    def render_values_row(term: Column, index: Column) -> Column:
        literals = (
            sql_text.portable_literal(term[name]) for name in ("bank_group", "box_code")
        )
        return format_string(
            "(%d, %d, CAST(%s AS STRING), %s)", index, term["sign"], *literals
        )

    template = _SIGNED_SUM_FORMAT.format(
        measure=measure,
        mapping=MAPPING_TABLE,
        positions=POSITIONS_TABLE,
        cell=", ".join(f"m.{name}" for name in mapping.dimensions),
        same_cell=" AND ".join(
            f"p.{name} IS NOT DISTINCT FROM t.{name}" for name in mapping.dimensions
        ),
        day=day.isoformat(),
    )
    script = format_string(
        template, array_join(transform("terms", render_values_row), ", ")
    )
    return validated.join(terms.hint("merge"), "aggregate_name", "left").select(
        "aggregate_name",
        col("equation").alias("original_equation"),
        col("computable").alias("valid"),
        F.filter("terms", lambda term: term["sign"] > 0)["box_code"].alias(
            "added_boxes"
        ),
        F.filter("terms", lambda term: term["sign"] < 0)["box_code"].alias(
            "subtracted_boxes"
        ),
        when(col("computable"), script).alias("sql_query"),
    )


def latest_scripts(scripts: DataFrame) -> DataFrame:
    """Return the latest script per aggregate and date, with a count of its ``versions``.

    Scripts are ranked by latest ``created_at``, with ties broken by highest ``prompt_version`` and
    then highest ``script_id``. Nulls rank lowest.
    """
    latest_script = max_by(
        struct("script_id", "sql_query", "prompt_version", "created_at", "category"),
        struct("created_at", "prompt_version", "script_id"),
    )
    return (
        scripts.filter("aggregate_name IS NOT NULL AND reporting_date IS NOT NULL")
        .groupBy("aggregate_name", "reporting_date")
        .agg(latest_script.alias("newest"), count("*").alias("versions"))
        .select("aggregate_name", "reporting_date", "newest.*", "versions")
    )


def stale_scripts(definitions: DataFrame, scripts: DataFrame) -> DataFrame:
    """Classify each summation's script as fresh, stale or missing, and flag orphaned scripts."""
    latest_scripts = (
        scripts.filter("aggregate_name IS NOT NULL AND sql_query IS NOT NULL")
        .groupBy("aggregate_name")
        .agg(
            F.max("script_id").alias("script_id"),
            max_by("original_equation", "script_id").alias("original_equation"),
        )
    )
    status = expr("""
        CASE WHEN needs_script IS NOT TRUE THEN 'orphan'
             WHEN script_id IS NULL THEN 'missing'
             WHEN original_equation <=> equation THEN 'fresh'
             ELSE 'stale' END""")
    return (
        definitions.withColumn("needs_script", notation.is_summation("equation"))
        .join(latest_scripts, "aggregate_name", "full")
        .filter("needs_script OR script_id IS NOT NULL")
        .select("aggregate_name", status.alias("status"), "seq", "script_id")
    )
