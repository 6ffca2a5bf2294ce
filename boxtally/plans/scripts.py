"""Jobs that build, store and audit SQL scripts for aggregates."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    struct,
    to_json,
)

from boxtally.functions.columns import date_array, join_lists, utc_now
from boxtally.functions.sql_text import MEASURE
from boxtally.operators import (
    definitions,
    drafting,
    metadata,
    replies,
    script_values,
    scripts,
)
from boxtally.operators.formula_scripts import render_formula_scripts
from boxtally.plans.defaults import CONCURRENT_CALLS, LISTED_BANKS, REPORTING_DATE
from boxtally.plans.inputs import Inputs
from boxtally.scaling import checkpoint_to_shared_folder
from boxtally.sources import catalog, handovers, uploads
from boxtally.sources.model_calls import call_model
from boxtally.sources.tables import read_table
from boxtally.sources.warehouse import Warehouse

# Append-only script table shared by all jobs.
SCRIPT_TABLE = "sql_scripts"

METADATA_TABLE = "current_equation_metadata"
DRAFT_TABLE = "script_drafts"


def _store_scripts(
    warehouse: Warehouse, new_scripts: DataFrame, day: date | None
) -> DataFrame:
    """Append scripts with their metadata map and a new run ID, and return the appended rows.

    If ``day`` is None, ``new_scripts`` must already have a ``reporting_date`` column.
    """
    run_id = uuid.uuid4().hex
    audit_cols = {
        "equation": metadata.metadata_map("original_equation"),
        "run_id": lit(run_id),
    }
    if "created_at" not in new_scripts.columns:
        audit_cols["created_at"] = utc_now()
    dated_scripts = (
        scripts.stamp_reporting_date(new_scripts, day) if day else new_scripts
    )
    warehouse.append(SCRIPT_TABLE, dated_scripts.withColumns(audit_cols))
    return warehouse.read(SCRIPT_TABLE).filter(col("run_id") == run_id)


def build_summation_scripts(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] | None = None,
    reporting_date: date = REPORTING_DATE,
    measure: str = MEASURE,
    banks: Sequence[str] = LISTED_BANKS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Render rule-based summation scripts for a reporting date and append them to the script table.

    A summation that is not a plain sum is stored with a null script and does not fail the job.
    """
    inputs = Inputs(spark, data_dir, names)
    filters = scripts.render_filter_scripts(inputs.sum_terms(), inputs.mapping)
    equations = inputs.summations.selectExpr(
        "aggregate_name", "equation AS original_equation"
    )
    drafts = equations.join(filters.hint("merge"), "aggregate_name", "left")
    finalized = scripts.finalize_scripts(drafts, reporting_date, banks, measure)
    stored = _store_scripts(
        warehouse or Warehouse.scratch(spark), finalized, reporting_date
    )
    return stored.select(*finalized.columns, "reporting_date")


def build_subtraction_scripts(
    spark: SparkSession,
    data_dir: str,
    *,
    reporting_date: date = REPORTING_DATE,
    measure: str = MEASURE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Validate each subtraction and append scripts for the valid ones to the script table."""
    inputs = Inputs(spark, data_dir)
    rendered = checkpoint_to_shared_folder(
        scripts.render_subtraction_scripts(
            inputs.definitions, inputs.mapping, inputs.groups, reporting_date, measure
        )
    )
    valid = rendered.filter("valid").select(
        "aggregate_name", "original_equation", "sql_query"
    )
    _store_scripts(warehouse or Warehouse.scratch(spark), valid, reporting_date)
    return scripts.stamp_reporting_date(
        join_lists(rendered.drop("original_equation")), reporting_date
    )


def build_formula_scripts(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] | None = None,
    reporting_date: date = REPORTING_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Validate equations with constants, products or mixed signs, and store the valid scripts."""
    inputs = Inputs(spark, data_dir, names)
    rendered = checkpoint_to_shared_folder(
        render_formula_scripts(
            inputs.definitions, inputs.mapping, inputs.groups, reporting_date
        )
    )
    valid = rendered.filter("valid").drop("valid")
    _store_scripts(warehouse or Warehouse.scratch(spark), valid, reporting_date)
    return scripts.stamp_reporting_date(rendered, reporting_date)


def build_requested_scripts(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    names: Sequence[str] | None = None,
    dates: Sequence[date] | None = None,
    banks: Sequence[str] = LISTED_BANKS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert uploaded definitions, store the merged metadata and build the requested scripts.

    Uploads are read from ``csv_path`` in file name order, or from ``equation_files`` by default.
    A script is built for each combination of ``names`` and ``dates``, where ``dates`` defaults to
    ``REPORTING_DATE``. If ``names`` is None, requests are read from ``run_requests`` and use their
    own dates unless ``dates`` overrides them.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir)
    if csv_path:
        files = uploads.read_files_as_uploads(spark, csv_path)
    else:
        files = inputs.table("equation_files")
    merged = definitions.upsert_definitions(
        inputs.definitions, uploads.parse_upload_records(files)
    )
    stored = warehouse.replace(
        METADATA_TABLE, metadata.extract_equation_metadata(merged)
    )

    keys = ["aggregate_name", "reporting_date"]
    if names is None:
        requests = inputs.table("run_requests")
    else:
        names_array = lit(list(names)).cast("array<string>")
        requests = spark.range(1).select(explode(names_array).alias("aggregate_name"))
        dates = dates or [REPORTING_DATE]
    if dates:
        requests = requests.withColumn("reporting_date", explode(date_array(dates)))
    rendered = checkpoint_to_shared_folder(
        scripts.render_requested_scripts(
            requests.select(*keys).dropna().distinct(),
            stored,
            inputs.mapping,
            inputs.groups,
            banks,
        )
    )
    _store_scripts(warehouse, rendered.filter("status = 'stored'").drop("status"), None)
    return rendered


def render_lookup_scripts(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write each summation's rule-based mapping lookup to ``lookup_scripts`` as JSON Lines."""
    warehouse = warehouse or Warehouse.scratch(spark)
    summations = Inputs(spark, data_dir, names).summations
    # Field names match the handover record schema.
    record = struct(
        "aggregate_name",
        metadata.metadata_struct("original_equation").alias("Equation"),
        col("sql_query").alias("SQL_Query"),
    )
    lookups = scripts.render_lookup_scripts(
        metadata.extract_equation_metadata(summations)
    )
    record_json = to_json(record, {"ignoreNullFields": "false"}).alias("record")
    stored = warehouse.replace(
        "lookup_scripts", lookups.select(record_json), file_format="text"
    )
    return stored.select(
        from_json("record", handovers.SCRIPT_RECORD_SCHEMA).alias("record")
    ).selectExpr(
        "record.aggregate_name",
        "record.Equation.original_equation",
        "record.Equation.execution_order",
        "record.SQL_Query AS sql_query",
    )


def _build_model_drafter(
    model: Callable[[str], str] | None, warehouse: Warehouse, concurrent_calls: int
) -> drafting.Drafter:
    return drafting.make_model_drafter(
        lambda prompts: call_model(prompts, model, warehouse, concurrent_calls)
    )


def _draft_and_store_scripts(
    inputs: Inputs,
    drafter: drafting.Drafter,
    day: date,
    banks: Sequence[str],
    warehouse: Warehouse,
) -> tuple[DataFrame, DataFrame]:
    """Draft lookups and filters, then store all drafts and the valid scripts.

    Returns the drafts and all finalized scripts, including those that failed validation.
    """
    lookups, filters = drafting.draft_lookups_and_filters(
        inputs.summations, inputs.mapping, drafter
    )
    drafts = lookups.select(*drafting.DRAFT_COLUMNS).union(
        filters.select(*drafting.DRAFT_COLUMNS)
    )
    warehouse.append(DRAFT_TABLE, drafts.withColumn("drafted_at", utc_now()))
    script_cols = (
        "aggregate_name",
        "original_equation",
        "sql_query",
        "drafted_by",
        "prompt_version",
    )
    validated = checkpoint_to_shared_folder(
        drafting.finalize_and_validate_scripts(
            filters, inputs.mapping.dimensions, day, banks
        ).select(
            *script_cols,
            coalesce("replied_at", utc_now()).alias("created_at"),
            array_size("result").cast("bigint").alias("mapping_rows"),
            "valid",
        )
    )
    _store_scripts(
        warehouse, validated.filter("valid").select(*script_cols, "created_at"), day
    )
    return drafts, validated


def draft_scripts_with_model(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] | None = None,
    model: Callable[[str], str] | None = None,
    concurrent_calls: int = CONCURRENT_CALLS,
    reporting_date: date = REPORTING_DATE,
    banks: Sequence[str] = LISTED_BANKS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Draft each summation's lookup and filter with a language model, and store the valid scripts.

    Returns two drafts per summation. Falls back to a rule-based draft if ``model`` is None, the
    call fails or the reply contains no statement. ``error`` records the reason, and ``drafted_by``
    identifies the fallback.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir, names)
    model_drafter = _build_model_drafter(model, warehouse, concurrent_calls)
    drafter = drafting.with_rule_based_fallback(
        model_drafter, inputs.summations, inputs.mapping
    )
    drafts, _ = _draft_and_store_scripts(
        inputs, drafter, reporting_date, banks, warehouse
    )
    return drafts.drop("prompt")


def run_model_route(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] | None = None,
    model: Callable[[str], str] | None = None,
    concurrent_calls: int = CONCURRENT_CALLS,
    reporting_date: date = REPORTING_DATE,
    banks: Sequence[str] = LISTED_BANKS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Draft, validate and store summation scripts without a rule-based fallback.

    Calls ``model`` if provided, otherwise replays the replies recorded in ``model_replies``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir, names)
    if model:
        drafter = _build_model_drafter(model, warehouse, concurrent_calls)
    else:
        drafter = drafting.make_replay_drafter(inputs.table("model_replies"))
    _, validated = _draft_and_store_scripts(
        inputs, drafter, reporting_date, banks, warehouse
    )
    return validated.select("aggregate_name", "mapping_rows", "sql_query", "valid")


def resolve_drafted_lookups(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Resolve each model-drafted lookup and write its rows or error to ``resolved_lookups``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir)
    resolved = replies.resolve_drafted_lookups(
        inputs.table("model_replies"), inputs.mapping
    )
    mapping_row_count = array_size("result").cast("bigint").alias("mapping_rows")
    return warehouse.replace("resolved_lookups", resolved).select(
        "reply_id",
        "pos",
        "aggregate_name",
        "sql_query",
        mapping_row_count,
        "boxes_found",
        "error",
    )


def store_drafted_scripts(
    spark: SparkSession,
    data_dir: str,
    *,
    reporting_date: date = REPORTING_DATE,
    measure: str = MEASURE,
    banks: Sequence[str] = LISTED_BANKS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Convert model-drafted position filters to date-filtered SUM queries and store them.

    Each is appended to the script table with its prompt version, using the reply timestamp as
    ``created_at``.
    """
    inputs = Inputs(spark, data_dir)
    statements = replies.extract_statements(
        inputs.table("model_replies").filter("prompt_stage = 'filter'")
    )
    output_cols = (
        "reply_id",
        "pos",
        "aggregate_name",
        "original_equation",
        "sql_query",
    )
    drafts = replies.with_definitions(statements, inputs.definitions).selectExpr(
        *output_cols, "prompt_version", "replied_at AS created_at"
    )
    finalized = scripts.finalize_scripts(
        drafts, reporting_date, banks, measure, every_select=True
    )
    stored = _store_scripts(
        warehouse or Warehouse.scratch(spark), finalized, reporting_date
    )
    return stored.select(*output_cols, "reporting_date")


def audit_lookup_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each drafted lookup against its equation for missing and extra box codes."""
    inputs = Inputs(spark, data_dir)
    return join_lists(
        replies.audit_lookup_drafts(inputs.table("model_replies"), inputs.definitions)
    )


def prompt_version_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prompt versions by reply completeness, expecting one statement per aggregate."""
    return replies.prompt_version_scorecard(
        read_table(spark, data_dir, "model_replies")
    )


def export_table_schemas(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("bank_positions", "box_mapping", "bank_group_reports"),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Export table schemas to ``table_schemas`` as a single JSON document for use in prompts.

    File-based inputs are first registered in the warehouse's namespace. Tables missing from the
    namespace are skipped. Returns one row per exported column.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    input_tables = ("bank_positions", "box_mapping", "bank_group_members")
    namespace = Inputs(spark, data_dir).in_catalog(warehouse, input_tables)
    columns = catalog.describe_tables(spark, namespace, tables)
    warehouse.replace(
        "table_schemas", catalog.build_schema_document(columns), file_format="text"
    )
    return columns.drop("comment")


def load_script_records(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load draft scripts from JSON handover payloads into the typed table ``script_records``.

    Invalid payloads are written to ``payload_quarantine``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    batches = read_table(spark, data_dir, "script_batches")
    warehouse.replace(
        "payload_quarantine", handovers.filter_invalid_payloads(batches, "payload")
    )
    records = warehouse.replace(
        "script_records", handovers.load_records(batches, "payload")
    )
    return records.selectExpr(
        "batch_id",
        "pos",
        "aggregate_name",
        "Equation.original_equation",
        "Equation.box_codes",
        "Equation.bank_groups",
        "SQL_Query AS sql_query",
        "REPORTING_DATE AS reporting_date",
    )


def append_scripts(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append handover scripts to the script table, evolving its schema to include new columns.

    A new script table is seeded from ``stored_scripts``. Records with a run label are appended
    first, then the rest in a second batch without that column. Returns all rows of the table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if (
        not warehouse.exists(SCRIPT_TABLE)
        or "script_id" not in warehouse.read(SCRIPT_TABLE).columns
    ):
        warehouse.append(SCRIPT_TABLE, read_table(spark, data_dir, "stored_scripts"))
    records = handovers.load_records(
        read_table(spark, data_dir, "script_batches"), "payload"
    )
    records = checkpoint_to_shared_folder(
        records.selectExpr(
            "batch_id", "aggregate_name", "SQL_Query AS sql_query", "run_label"
        )
    )
    warehouse.append(SCRIPT_TABLE, records.filter("run_label IS NOT NULL"))
    warehouse.append(
        SCRIPT_TABLE, records.filter("run_label IS NULL").drop("run_label")
    )
    return warehouse.read(SCRIPT_TABLE).select(
        "script_id",
        "batch_id",
        "aggregate_name",
        "sql_query",
        "reporting_date",
        "run_label",
    )


def latest_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored script per aggregate and reporting date."""
    return scripts.latest_scripts(read_table(spark, data_dir, "stored_scripts"))


def stale_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify summation scripts as fresh, stale, missing or orphaned."""
    inputs = Inputs(spark, data_dir)
    return scripts.stale_scripts(inputs.definitions, inputs.table("stored_scripts"))


def evaluate_stored_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the result of each stored script without executing its SQL."""
    inputs = Inputs(spark, data_dir)
    return script_values.evaluate_stored_scripts(
        inputs.table("stored_scripts"), inputs.positions
    )


def reconcile_stored_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored script's result with the result of its original equation."""
    inputs = Inputs(spark, data_dir)
    return script_values.reconcile_stored_scripts(
        inputs.table("stored_scripts"), inputs.positions, inputs.mapping, inputs.groups
    )


def audit_filter_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored scripts for omitted dimensions and missing or extra filter values."""
    inputs = Inputs(spark, data_dir)
    stored = inputs.table("stored_scripts")
    return join_lists(
        script_values.audit_filter_scripts(stored, inputs.mapping, inputs.groups)
    )
