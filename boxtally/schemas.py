"""Schema definitions for the input tables."""

# The coded dimensions that together identify a cell of a reporting form, in column order.
DIMENSIONS = tuple(
    "met cud bas cps rcp rpr mcb cls cpz ifp mbc mca mce mcg mcj mcq mcy mpt".split()
)

# Data type for all summed amounts in results.
MONEY_TYPE = "decimal(38,2)"

# Definition fields, in the column order of uploaded CSV files.
DEFINITION_FIELDS = (
    "aggregate_name",
    "description",
    "equation",
    "functions_used",
    "frequency",
)


def string_columns_ddl(names: tuple[str, ...]) -> str:
    """Return the DDL for string columns with the given names."""
    return ", ".join(f"{name} string" for name in names)


_POSITION_SCHEMA = (
    f"bank string, reporting_date date, {string_columns_ddl(DIMENSIONS)}, "
    "position_value decimal(18,2), received_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "equations": f"seq bigint, {string_columns_ddl(DEFINITION_FIELDS)}",
    "equation_files": (
        "file_id bigint, file_name string, uploaded_at timestamp_ntz, csv_text string"
    ),
    "box_mapping": (
        "box_code string, table_code string, row_code string, column_code string, dps string, "
        f"{string_columns_ddl(DIMENSIONS)}"
    ),
    "bank_positions": f"position_id bigint, {_POSITION_SCHEMA}",
    "position_amendments": (
        f"amendment_id bigint, position_id bigint, change_kind string, {_POSITION_SCHEMA}"
    ),
    "banks": "bank string, bank_name string, bank_type string, parent_bank string",
    "bank_group_members": "bank_group string, bank string",
    "model_replies": (
        "reply_id bigint, prompt_stage string, prompt_version int, replied_at timestamp_ntz, "
        "aggregate_names array<string>, reply_text string"
    ),
    "script_batches": "batch_id bigint, created_at timestamp_ntz, payload string",
    "stored_scripts": (
        "script_id bigint, aggregate_name string, original_equation string, sql_query string, "
        "reporting_date date, prompt_version int, created_at timestamp_ntz, category string, "
        "review_verdict string"
    ),
    "run_requests": (
        "request_id bigint, aggregate_name string, reporting_date date, "
        "bank_list array<string>, requested_at timestamp_ntz"
    ),
    "flow_adjustments": (
        "adjustment_id bigint, box_code string, bank string, reporting_date date, "
        "adjustment_kind string, adjustment_value decimal(18,2)"
    ),
}
