"""DuckDB reference queries for the expected results of the script jobs."""

from boxtally.plans.common_sql import (
    REPORTING_DATE_SQL,
    COMMON_CTES,
    join_list_sql,
    quote_literal_sql,
)
from boxtally.plans.mappings_sql import VALUE_SETS
from boxtally.schemas import DIMENSIONS

SELECT_SUM = "'SELECT SUM(POSITION_VALUE) as aggregate_result'"
PREDICATES = """' AND REPORTING_DATE = ''2024-09-01'''
    || if(len(group_names) > 0, ' AND BANK IN ( ''BANK10'',''BANK11'',''BANK12'')', '')"""

CONDITIONS = f"""{VALUE_SETS}, conditions AS (
    SELECT aggregate_name, string_agg(
        clause, ' AND ' ORDER BY list_position({list(DIMENSIONS)}, dimension)
    ) AS condition
    FROM (
        SELECT aggregate_name, dimension, '(' || string_agg(
            upper(dimension) || coalesce(' = ' || {quote_literal_sql("dimension_value")}, ' IS NULL'),
            ' OR ' ORDER BY dimension_value NULLS LAST
        ) || ')' AS clause
        FROM value_sets GROUP BY aggregate_name, dimension
    )
    GROUP BY aggregate_name
)"""

BUILD_SUMMATION_SCRIPTS = f"""{COMMON_CTES}, {CONDITIONS}
SELECT aggregate_name, equation AS original_equation,
    CASE WHEN plain_sum THEN
        {SELECT_SUM} || ' FROM bank_positions WHERE ' || condition || {PREDICATES}
    END AS sql_query,
    {REPORTING_DATE_SQL} AS reporting_date
FROM book LEFT JOIN conditions USING (aggregate_name)
WHERE summation"""

RENDER_LOOKUP_SCRIPTS = f"""{COMMON_CTES}
SELECT aggregate_name, equation AS original_equation, execution_order,
    CASE WHEN len(codes) > 0 THEN 'SELECT * FROM box_mapping WHERE box_code IN ('
        || array_to_string([{quote_literal_sql("c")} FOR c, i IN codes IF list_position(codes, c) = i], ', ')
        || ');' END AS sql_query
FROM book WHERE summation"""

_DRAFTED = r"""drafted AS (
    SELECT *,
        [replace(s, $$''$$, $$'$$) FOR s IN regexp_extract_all(sql_query, $$'((?:[^']|'')*)'$$, 1)]
            AS strings,
        lower(regexp_replace(sql_query, $$'(?:[^']|'')*'$$, $$''$$, 'g')) AS outline
    FROM entries WHERE prompt_stage = 'lookup'
)"""

RESOLVE_DRAFTED_LOOKUPS = rf"""{COMMON_CTES}, {_DRAFTED},
checked AS (
    SELECT *,
        CASE WHEN sql_query IS NULL THEN 'no_statement'
             WHEN NOT regexp_full_match(
                 regexp_replace(outline, '[ \t\r\n]+', ' ', 'g'),
                 $$select ?\* ?from box_mapping where box_code in ?\( ?''( ?, ?'')* ?\) ?;$$
             ) THEN 'not_runnable' END AS error
    FROM drafted
)
SELECT reply_id, pos, aggregate_name, sql_query,
    if(error IS NULL, count(box_code), NULL) AS mapping_rows,
    if(error IS NULL, count(DISTINCT box_code), NULL) AS boxes_found, error
FROM checked LEFT JOIN box_mapping ON list_contains(strings, box_code)
GROUP BY reply_id, pos, aggregate_name, sql_query, error"""

STORE_DRAFTED_SCRIPTS = f"""{COMMON_CTES}
SELECT reply_id, pos, aggregate_name, equation AS original_equation,
    replace(replace(sql_query, 'SELECT *', {SELECT_SUM}), ';', '') || {PREDICATES} AS sql_query,
    {REPORTING_DATE_SQL} AS reporting_date
FROM entries LEFT JOIN book USING (aggregate_name)
WHERE prompt_stage = 'filter'"""

AUDIT_LOOKUP_DRAFTS = f"""{COMMON_CTES}, {_DRAFTED}
SELECT reply_id, pos, aggregate_name,
    CASE WHEN seq IS NULL THEN 'no_definition' WHEN sql_query IS NULL THEN 'no_statement'
         WHEN len(missing || extra) = 0 THEN 'match' ELSE 'mismatch' END AS verdict,
    if(verdict LIKE '%match', {join_list_sql("missing")}, NULL) AS missing_boxes,
    if(verdict LIKE '%match', {join_list_sql("extra")}, NULL) AS extra_boxes
FROM (
    SELECT *, list_sort(list_distinct([c FOR c IN codes IF c NOT IN strings])) AS missing,
        list_sort(list_distinct([c FOR c IN strings IF c NOT IN codes])) AS extra
    FROM drafted LEFT JOIN book USING (aggregate_name)
)"""

PROMPT_VERSION_SCORECARD = f"""{COMMON_CTES}
SELECT prompt_stage, prompt_version, count(*) AS replies, sum(asked)::BIGINT AS entries,
    sum(given)::BIGINT AS statements, count(*) FILTER (given < asked) AS short_replies,
    count(*) FILTER (given > asked) AS surplus_replies,
    sum(least(asked, given)) / nullif(sum(asked), 0) AS answered_share
FROM (SELECT *, coalesce(len(aggregate_names), 0) AS asked, len(found) AS given FROM replies)
GROUP BY prompt_stage, prompt_version"""

LOAD_SCRIPT_RECORDS = f"""{COMMON_CTES}
SELECT batch_id, pos, record ->> '$.aggregate_name' AS aggregate_name,
    record ->> '$.Equation.original_equation' AS original_equation,
    record ->> '$.Equation.box_codes' AS box_codes,
    record ->> '$.Equation.bank_groups' AS bank_groups,
    record ->> '$.SQL_Query' AS sql_query, record ->> '$.REPORTING_DATE' AS reporting_date
FROM handed_over"""

APPEND_SCRIPTS = f"""{COMMON_CTES}
SELECT script_id, NULL::BIGINT AS batch_id, aggregate_name, sql_query, reporting_date,
    NULL::VARCHAR AS run_label
FROM stored_scripts
UNION ALL
SELECT NULL, batch_id, record ->> '$.aggregate_name', record ->> '$.SQL_Query', NULL,
    record ->> '$.run_label'
FROM handed_over"""

LATEST_SCRIPTS = """
SELECT aggregate_name, reporting_date, script_id, sql_query, prompt_version, created_at, category,
    count(*) OVER pair AS versions
FROM stored_scripts
WHERE aggregate_name IS NOT NULL AND reporting_date IS NOT NULL
WINDOW pair AS (PARTITION BY aggregate_name, reporting_date)
QUALIFY row_number() OVER (
    pair ORDER BY created_at DESC NULLS LAST, prompt_version DESC NULLS LAST, script_id DESC
) = 1"""

STALE_SCRIPTS = f"""{COMMON_CTES},
newest AS (
    SELECT * FROM stored_scripts WHERE aggregate_name IS NOT NULL AND sql_query IS NOT NULL
    QUALIFY script_id = max(script_id) OVER (PARTITION BY aggregate_name)
)
SELECT aggregate_name,
    CASE WHEN NOT coalesce(summation, false) THEN 'orphan' WHEN script_id IS NULL THEN 'missing'
         WHEN original_equation IS DISTINCT FROM equation THEN 'stale' ELSE 'fresh' END AS status,
    seq, script_id
FROM book FULL JOIN newest USING (aggregate_name)
WHERE summation OR script_id IS NOT NULL"""
