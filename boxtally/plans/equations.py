"""Jobs for equation definitions: metadata, tokenization, validation, uploads and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from boxtally.functions.columns import join_lists
from boxtally.operators import (
    book,
    definitions,
    families,
    metadata,
    similarity,
    terms,
    tokens,
    validation,
)
from boxtally.plans.defaults import TRIAL_ROWS
from boxtally.plans.inputs import Inputs
from boxtally.scaling import checkpoint_to_shared_folder, repartition_for_parallelism
from boxtally.schemas import DEFINITION_FIELDS
from boxtally.sources import uploads
from boxtally.sources.catalog import scan_table
from boxtally.sources.tables import read_table
from boxtally.sources.warehouse import Warehouse


def preprocess_equations(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract the routing metadata for each equation and write it to ``equation_metadata``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    equations = repartition_for_parallelism(
        read_table(spark, data_dir, "equations"), "seq"
    )
    warehouse.replace(
        "equation_metadata", metadata.extract_equation_metadata(equations, "seq")
    )
    return join_lists(scan_table(spark, warehouse.name("equation_metadata")))


def preprocess_flow_files(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Extract equation metadata for each record in the CSV file or folder at ``csv_path``.

    By default, the uploaded files are staged in a folder and read from there. Records with the
    wrong number of fields are written to ``flow_file_quarantine``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if csv_path:
        records = checkpoint_to_shared_folder(
            uploads.with_file_id(uploads.read_equations_csv(spark, csv_path))
        )
    else:
        staging_dir = warehouse.new_folder("uploaded_files")
        uploads.write_upload_folder(
            read_table(spark, data_dir, "equation_files"), staging_dir
        )
        records = checkpoint_to_shared_folder(
            uploads.read_upload_folder(spark, staging_dir)
        )
    malformed_records = records.filter("bad_record IS NOT NULL").select(
        "file_id", "bad_record"
    )
    warehouse.replace("flow_file_quarantine", malformed_records)
    return join_lists(
        metadata.extract_equation_metadata(
            records.filter("bad_record IS NULL"), "file_id"
        )
    )


def merge_equation_uploads(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write ``current_definitions`` and upsert the latest uploaded definition of each aggregate.

    Invalid records are written to ``upload_quarantine``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Inputs(spark, data_dir)
    current_definitions = inputs.definitions.selectExpr(
        *DEFINITION_FIELDS, "'kept' AS outcome", "bigint(NULL) AS file_id"
    )
    target = warehouse.replace("current_definitions", current_definitions)
    records = checkpoint_to_shared_folder(
        uploads.parse_upload_records(inputs.table("equation_files"))
    )
    warehouse.replace("upload_quarantine", definitions.find_invalid_uploads(records))
    upserts = definitions.classify_upload_outcomes(
        definitions.get_latest_uploads(records), target
    )
    return warehouse.merge("current_definitions", upserts, ["aggregate_name"])


def latest_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest definition of each aggregate with its version count."""
    return definitions.get_latest_definitions(read_table(spark, data_dir, "equations"))


def limit_equations(
    spark: SparkSession, data_dir: str, *, rows: int = TRIAL_ROWS
) -> DataFrame:
    """Return the earliest ``rows`` definitions as a deterministic sample for trial runs."""
    return definitions.limit_equations(read_table(spark, data_dir, "equations"), rows)


def definition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive definition versions, reporting text changes and added or removed boxes."""
    return join_lists(
        definitions.diff_definition_versions(read_table(spark, data_dir, "equations"))
    )


def filter_requested_summations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested aggregates classified as summations, with their request counts."""
    inputs = Inputs(spark, data_dir)
    request_counts = (
        inputs.table("run_requests")
        .groupBy("aggregate_name")
        .agg(count("*").alias("requests"))
    )
    return (
        metadata.filter_summations(
            metadata.extract_equation_metadata(inputs.definitions, "seq")
        )
        .select(
            "aggregate_name", "seq", "original_equation", "execution_order", "box_codes"
        )
        .join(request_counts, "aggregate_name")
        .transform(join_lists)
    )


def parse_constant_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equations containing a decimal constant, with their typed tokens as JSON."""
    equations = read_table(spark, data_dir, "equations")
    return tokens.equation_parts_json(definitions.filter_with_constants(equations))


def equation_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each equation into one row per token, with its position and type."""
    return tokens.equation_tokens(read_table(spark, data_dir, "equations"))


def token_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each box reference with its bank group, suffix and enclosing token's position."""
    return tokens.token_references(read_table(spark, data_dir, "equations"))


def linear_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each current linear equation into (bank group, box, coefficient) terms."""
    return terms.linear_terms(Inputs(spark, data_dir).definitions)


def validate_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all validation issues that prevent current definitions from being computed."""
    inputs = Inputs(spark, data_dir)
    return validation.validate_equations(
        inputs.definitions, inputs.mapping, inputs.groups
    )


def suggest_box_corrections(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest mapped box code for each unmapped code in the current definitions."""
    inputs = Inputs(spark, data_dir)
    return validation.suggest_box_corrections(
        inputs.definitions, inputs.mapping, max_distance
    )


def double_counted_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of terms in a sum that would double-count positions."""
    inputs = Inputs(spark, data_dir)
    return book.double_counted_references(
        inputs.sum_terms(), inputs.mapping, inputs.groups
    )


def equivalent_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sums with identical terms but different aggregate names."""
    return book.find_equivalent_aggregates(Inputs(spark, data_dir).sum_terms())


def similar_aggregates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7, min_boxes: int = 4
) -> DataFrame:
    """Find aggregates with near-duplicate box sets, which are likely copies that have diverged."""
    return similarity.similar_aggregates(
        Inputs(spark, data_dir).definitions, threshold, min_boxes
    )


def aggregate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aggregates into families: connected components linked by shared boxes.

    Each family can be rerun independently.
    """
    return families.aggregate_families(Inputs(spark, data_dir).definitions)
