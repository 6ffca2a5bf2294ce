"""Individual preprocessing and script generation steps, for debugging the full jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxtally.functions import notation
from boxtally.functions.columns import join_lists
from boxtally.operators import definitions, metadata, replies, scripts, tokens, totals
from boxtally.operators.mapping import extract_referenced_boxes
from boxtally.plans.defaults import LISTED_BANKS, REPORTING_DATE
from boxtally.plans.inputs import Inputs
from boxtally.scaling import checkpoint_to_shared_folder
from boxtally.schemas import DEFINITION_FIELDS
from boxtally.sources import catalog, handovers, uploads
from boxtally.sources.tables import read_table
from boxtally.sources.warehouse import Warehouse


def _select_per_equation(df: DataFrame, column: str) -> DataFrame:
    return join_lists(df.select("seq", "aggregate_name", column))


def read_equations_csv(
    spark: SparkSession, data_dir: str, *, csv_path: str | None = None
) -> DataFrame:
    """Read valid five-field records from a CSV file or folder, or from all uploads by default."""
    if csv_path:
        # Checkpoint first: Spark rejects CSV queries that read only the corrupt record column.
        records = checkpoint_to_shared_folder(
            uploads.read_equations_csv(spark, csv_path)
        )
    else:
        records = uploads.parse_upload_records(
            read_table(spark, data_dir, "equation_files")
        )
    return records.filter("bad_record IS NULL").select(*DEFINITION_FIELDS)


def scan_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "equations",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Register an input table in the catalog for SQL access and read it by qualified name."""
    namespace = Inputs(spark, data_dir).in_catalog(
        warehouse or Warehouse.scratch(spark), [table]
    )
    return catalog.scan_table(spark, f"{namespace}.{table}")


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each handover record's name, draft script and run label without storing them."""
    batches = read_table(spark, data_dir, "script_batches")
    return handovers.load_records(batches, "payload").selectExpr(
        "batch_id", "pos", "aggregate_name", "SQL_Query AS sql_query", "run_label"
    )


def stamp_reporting_date(
    spark: SparkSession, data_dir: str, *, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Return handover records with the run's typed date instead of their free-form date string."""
    return scripts.stamp_reporting_date(load_records(spark, data_dir), reporting_date)


def extract_box_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the box codes from each equation, preserving order and duplicates."""
    equations = read_table(spark, data_dir, "equations")
    return _select_per_equation(metadata.extract_box_codes(equations), "box_codes")


def extract_bank_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct bank groups from each equation."""
    equations = read_table(spark, data_dir, "equations")
    return _select_per_equation(metadata.extract_bank_groups(equations), "bank_groups")


def extract_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct operators from each equation."""
    equations = read_table(spark, data_dir, "equations")
    return _select_per_equation(metadata.extract_operators(equations), "operators")


def extract_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct function names from each equation."""
    equations = read_table(spark, data_dir, "equations")
    return _select_per_equation(metadata.extract_functions(equations), "aggfunction")


def tag_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the function names and flow tags for each equation."""
    equations = metadata.extract_functions(read_table(spark, data_dir, "equations"))
    return _select_per_equation(metadata.tag_flows(equations), "aggfunction")


def classify_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each equation's classification in ``execution_order``."""
    equations = metadata.extract_operators(read_table(spark, data_dir, "equations"))
    return _select_per_equation(
        metadata.classify_equations(equations), "execution_order"
    )


def equation_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract metadata from the current definitions without storing it."""
    return join_lists(
        metadata.extract_equation_metadata(Inputs(spark, data_dir).definitions)
    )


def equation_parts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each equation with its typed parts as JSON, whether or not it contains constants."""
    return tokens.equation_parts_json(read_table(spark, data_dir, "equations"))


def filter_by_name(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] | None = None
) -> DataFrame:
    """Filter current definitions by aggregate name, defaulting to the names in ``run_requests``."""
    inputs = Inputs(spark, data_dir)
    requested_names = inputs.table("run_requests") if names is None else names
    return definitions.filter_by_name(inputs.definitions, requested_names)


def filter_with_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equations that contain a standalone decimal constant."""
    return definitions.filter_with_constants(read_table(spark, data_dir, "equations"))


def filter_summations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata for the current definitions that are routed as summations."""
    current_metadata = metadata.extract_equation_metadata(
        Inputs(spark, data_dir).definitions
    )
    return join_lists(metadata.filter_summations(current_metadata))


def filter_reporting_date(
    spark: SparkSession, data_dir: str, *, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Return the positions for a single reporting date."""
    return totals.filter_reporting_date(
        read_table(spark, data_dir, "bank_positions"), reporting_date
    )


def render_filter_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a column-wise position filter for each summation with at least one mapped box."""
    inputs = Inputs(spark, data_dir)
    summations = inputs.definitions.filter(notation.is_summation("equation"))
    return scripts.render_filter_scripts(
        extract_referenced_boxes(summations), inputs.mapping
    )


def extract_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SQL statement for each aggregate from each model reply."""
    statements = replies.extract_statements(
        read_table(spark, data_dir, "model_replies")
    )
    return statements.select(*replies.STATEMENT_COLUMNS)


def finalize_scripts(
    spark: SparkSession,
    data_dir: str,
    *,
    reporting_date: date = REPORTING_DATE,
    banks: Sequence[str] = LISTED_BANKS,
) -> DataFrame:
    """Convert handover draft filters to date-filtered SUM queries and add ``reporting_date``."""
    batches = read_table(spark, data_dir, "script_batches")
    drafts = handovers.load_records(batches, "payload").selectExpr(
        "batch_id",
        "pos",
        "aggregate_name",
        "Equation.original_equation",
        "SQL_Query AS sql_query",
    )
    finalized = scripts.finalize_scripts(drafts, reporting_date, banks)
    return scripts.stamp_reporting_date(finalized, reporting_date)
