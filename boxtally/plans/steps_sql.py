"""DuckDB reference queries for the expected results of the individual steps."""

from boxtally.plans.common_sql import (
    REPORTING_DATE_SQL,
    COMMON_CTES,
    equation_metadata_sql,
    join_list_sql,
)
from boxtally.plans.equations_sql import (
    FUNCTIONS_AND_TAGS,
    HAS_DECIMAL,
    LATEST_DEFINITION,
    METADATA,
)
from boxtally.plans.scripts_sql import CONDITIONS, PREDICATES, SELECT_SUM


def _per_equation_sql(expression: str, name: str) -> str:
    return f"SELECT seq, aggregate_name, {expression} AS {name} FROM ({equation_metadata_sql('equations')})"


READ_EQUATIONS_CSV = (
    f"{COMMON_CTES} SELECT * EXCLUDE (file_id, record_no) FROM csv_records"
)

SCAN_TABLE = "SELECT * FROM equations"

LOAD_RECORDS = f"""{COMMON_CTES}
SELECT batch_id, pos, record ->> '$.aggregate_name' AS aggregate_name,
    record ->> '$.SQL_Query' AS sql_query, record ->> '$.run_label' AS run_label
FROM handed_over"""

STAMP_REPORTING_DATE = (
    f"SELECT *, {REPORTING_DATE_SQL} AS reporting_date FROM ({LOAD_RECORDS})"
)

EXTRACT_BOX_CODES = _per_equation_sql(join_list_sql("codes"), "box_codes")

EXTRACT_BANK_GROUPS = _per_equation_sql(join_list_sql("group_names"), "bank_groups")

EXTRACT_OPERATORS = _per_equation_sql(join_list_sql("symbols"), "operators")

EXTRACT_FUNCTIONS = _per_equation_sql(
    join_list_sql("list_sort(list_distinct(functions))"), "aggfunction"
)

TAG_FLOWS = _per_equation_sql(FUNCTIONS_AND_TAGS, "aggfunction")

CLASSIFY_EQUATIONS = _per_equation_sql("execution_order", "execution_order")

EQUATION_METADATA = f"{COMMON_CTES} SELECT {METADATA} FROM book"

FILTER_BY_NAME = f"{LATEST_DEFINITION} SEMI JOIN run_requests USING (aggregate_name)"

FILTER_WITH_CONSTANTS = f"SELECT * FROM equations WHERE {HAS_DECIMAL}"

FILTER_SUMMATIONS = f"{EQUATION_METADATA} WHERE summation"

FILTER_REPORTING_DATE = (
    f"SELECT * FROM bank_positions WHERE reporting_date = {REPORTING_DATE_SQL}"
)

RENDER_FILTER_SCRIPTS = f"""{COMMON_CTES}, {CONDITIONS}
SELECT aggregate_name, 'SELECT * FROM bank_positions WHERE ' || condition || ';' AS sql_query
FROM conditions"""

EXTRACT_STATEMENTS = f"{COMMON_CTES} SELECT * FROM entries"

FINALIZE_SCRIPTS = rf"""{COMMON_CTES},
drafts AS (
    SELECT batch_id, pos, record ->> '$.aggregate_name' AS aggregate_name,
        record ->> '$.Equation.original_equation' AS equation, record ->> '$.SQL_Query' AS draft
    FROM handed_over
)
SELECT batch_id, pos, aggregate_name, equation AS original_equation,
    regexp_replace(regexp_replace(draft, ';\s*$', ''), '^\s*SELECT\s+\*', {SELECT_SUM})
        || {PREDICATES} AS sql_query,
    {REPORTING_DATE_SQL} AS reporting_date
FROM ({equation_metadata_sql("drafts")})"""
