"""DuckDB reference queries for the aggregate jobs and the reporting run."""

from boxtally.plans.common_sql import (
    DIMENSION_COLUMNS_SQL,
    REPORTING_DATE_SQL,
    CELL_JOIN_CONDITION,
    COMMON_CTES,
    computability_sql,
    reference_join_condition,
    scoped_positions_sql,
    reference_terms_sql,
)
from boxtally.plans.positions_sql import AMENDED
from boxtally.schemas import DIMENSIONS

_TERM_TOTAL = reference_join_condition("r", "t")
_VALUE_LISTS = ", ".join(
    f"list(DISTINCT coalesce('=' || {name}, '')) AS {name}" for name in DIMENSIONS
)
_ADMITS = " AND ".join(
    f"list_contains(f.{name}, coalesce('=' || c.{name}, ''))" for name in DIMENSIONS
)

# Evaluate each sum's column-wise filter against every reported cell.
_COLUMNWISE = f"""
reported AS (SELECT * FROM bank_positions WHERE reporting_date = {REPORTING_DATE_SQL}),
filters AS (
    SELECT aggregate_name, {_VALUE_LISTS} FROM sum_terms JOIN boxes USING (box_code) GROUP BY ALL
), admitted AS (
    SELECT aggregate_name, group_names, c.*
    FROM filters AS f
    JOIN (SELECT DISTINCT {DIMENSION_COLUMNS_SQL} FROM reported) AS c ON {_ADMITS}
    JOIN sums USING (aggregate_name)
), matched AS (
    SELECT aggregate_name, p.*
    FROM admitted AS m
    JOIN reported AS p ON {CELL_JOIN_CONDITION}
    LEFT JOIN (SELECT bank, list(bank_group) AS member_of FROM members GROUP BY bank) USING (bank)
    WHERE len(group_names) = 0 OR list_has_any(group_names, member_of)
)"""

SUM_POSITIONS = f"""{COMMON_CTES}
SELECT aggregate_name, {REPORTING_DATE_SQL} AS reporting_date, plain_sum AS computed, aggregate_result
FROM book LEFT JOIN (SELECT * FROM sum_values WHERE reporting_date = {REPORTING_DATE_SQL}) USING (aggregate_name)
WHERE summation"""

SUM_POSITIONS_COLUMNWISE = f"""{COMMON_CTES}, {_COLUMNWISE}
SELECT aggregate_name, {REPORTING_DATE_SQL} AS reporting_date, count(position_id) AS matched_rows,
    sum(position_value) AS aggregate_result
FROM sums LEFT JOIN matched USING (aggregate_name)
GROUP BY aggregate_name"""

MATCH_POSITIONS_COLUMNWISE = f"""{COMMON_CTES}, {_COLUMNWISE}
SELECT aggregate_name, {DIMENSION_COLUMNS_SQL}, count(*) AS position_rows, sum(position_value) AS total_value
FROM matched GROUP BY ALL"""

COMPARE_MATCH_MODES = f"""{COMMON_CTES}, {_COLUMNWISE},
counted AS (
    SELECT aggregate_name, {DIMENSION_COLUMNS_SQL}, count(*) AS times
    FROM sum_terms JOIN boxes USING (box_code) GROUP BY ALL
)
SELECT s.aggregate_name, sum(times * position_value) AS exact_result,
    sum(position_value) AS columnwise_result,
    coalesce(sum(position_value) FILTER (times IS NULL), 0) AS extra_amount,
    coalesce(sum((times - 1) * position_value), 0) AS repeated_amount
FROM sums AS s
LEFT JOIN matched AS p ON p.aggregate_name = s.aggregate_name
LEFT JOIN counted AS m ON m.aggregate_name = s.aggregate_name AND {CELL_JOIN_CONDITION}
WHERE len(group_names) = 0
GROUP BY ALL"""

SIGNED_SUM = f"""{COMMON_CTES},
differences AS (
    SELECT * FROM book WHERE computable AND NOT summation AND NOT regexp_matches(shape, '[N*/]')
)
SELECT aggregate_name, d.reporting_date, sum(sign * box_total) AS aggregate_result
FROM ({reference_terms_sql("differences", "aggregate_name")}) AS r
JOIN dates AS d ON true
LEFT JOIN totals AS t ON {_TERM_TOTAL} AND t.reporting_date = d.reporting_date
GROUP BY ALL"""

SERVE_RUN_REQUESTS = f"""{COMMON_CTES},
answers AS (
    SELECT request_id, sum(position_value) AS aggregate_result
    FROM run_requests AS q
    JOIN sum_terms AS r USING (aggregate_name)
    JOIN scoped AS t ON {_TERM_TOTAL} AND t.reporting_date = q.reporting_date
    WHERE bank_list IS NULL OR list_contains(bank_list, bank)
    GROUP BY ALL
)
SELECT request_id, aggregate_name, reporting_date,
    CASE WHEN seq IS NULL THEN 'unknown_aggregate' WHEN NOT plain_sum THEN 'not_plain_sum'
         WHEN reporting_date IS NULL THEN 'no_date' ELSE 'ok' END AS status,
    aggregate_result
FROM run_requests LEFT JOIN book USING (aggregate_name) LEFT JOIN answers USING (request_id)"""

BANK_GROUP_AGGREGATES = f"""{COMMON_CTES}
SELECT aggregate_name, g.bank_group, {REPORTING_DATE_SQL} AS reporting_date, sum(box_total) AS aggregate_result
FROM (SELECT aggregate_name, unnest(codes) AS box_code FROM sums WHERE len(group_names) = 0) AS r
JOIN (SELECT DISTINCT bank_group FROM bank_group_members) AS g ON g.bank_group IS NOT NULL
LEFT JOIN totals AS t
    ON t.box_code = r.box_code AND t.bank_group = g.bank_group AND t.reporting_date = {REPORTING_DATE_SQL}
GROUP BY aggregate_name, g.bank_group"""

AGGREGATE_HISTORY = f"{COMMON_CTES} SELECT * FROM sum_values"

AGGREGATE_CHANGES = f"""{COMMON_CTES}
SELECT s.aggregate_name, v.reporting_date, frequency, v.aggregate_result,
    earlier.aggregate_result AS previous_result,
    v.aggregate_result - previous_result AS change_amount,
    change_amount::DOUBLE / nullif(abs(previous_result), 0)::DOUBLE AS growth
FROM sums AS s
JOIN (VALUES ('M', 1), ('Q', 3), ('A', 12)) AS periods (frequency, months) USING (frequency)
JOIN sum_values AS v ON v.aggregate_name = s.aggregate_name
LEFT JOIN sum_values AS earlier ON earlier.aggregate_name = s.aggregate_name
    AND earlier.reporting_date = v.reporting_date - to_months(months)
WHERE day(v.reporting_date) = 1 AND month(v.reporting_date) % months = 0"""

FLASH_VERSUS_FINAL = f"""{COMMON_CTES}
SELECT aggregate_name, sum(position_value) FILTER (received_at < '2024-10-11') AS flash_result,
    sum(position_value) AS final_result,
    coalesce(final_result, 0) - coalesce(flash_result, 0) AS late_amount,
    count(*) FILTER (received_at >= '2024-10-11') AS late_rows
FROM sum_terms AS r LEFT JOIN scoped AS t ON {_TERM_TOTAL} AND t.reporting_date = {REPORTING_DATE_SQL}
GROUP BY aggregate_name"""

AGGREGATE_REVISIONS = f"""{COMMON_CTES}, {AMENDED},
sides AS (
    SELECT box_code, bank_group, reporting_date, sum(position_value) AS before
    FROM ({scoped_positions_sql("(SELECT DISTINCT * FROM bank_positions)")}) GROUP BY 1, 2, 3
    UNION ALL BY NAME
    SELECT box_code, bank_group, reporting_date, sum(position_value) AS later
    FROM ({scoped_positions_sql("amended")}) GROUP BY 1, 2, 3
)
SELECT aggregate_name, reporting_date, sum(before) AS old_result, sum(later) AS new_result,
    coalesce(new_result, 0) - coalesce(old_result, 0) AS revision
FROM sum_terms AS r JOIN sides AS t ON {_TERM_TOTAL}
WHERE reporting_date IS NOT NULL
GROUP BY aggregate_name, reporting_date
HAVING old_result IS DISTINCT FROM new_result"""

AGGREGATE_BREAKDOWN = f"""{COMMON_CTES}
SELECT r.*, coalesce(bank_count, 0) AS bank_count, occurrences * box_total AS contribution,
    contribution::DOUBLE
        / nullif(sum(contribution) OVER (PARTITION BY aggregate_name), 0)::DOUBLE AS share
FROM (
    SELECT aggregate_name, bank_group, box_code, count(*) AS occurrences FROM sum_terms GROUP BY ALL
) AS r
LEFT JOIN totals AS t ON {_TERM_TOTAL} AND t.reporting_date = {REPORTING_DATE_SQL}"""

LISTED_BANK_CONTRIBUTIONS = f"""{COMMON_CTES}
SELECT aggregate_name, listed AS bank, sum(position_value) FILTER (t.bank = listed) AS bank_result,
    sum(position_value) AS aggregate_result,
    bank_result::DOUBLE / nullif(aggregate_result, 0)::DOUBLE AS share
FROM (SELECT *, unnest(['BANK10', 'BANK11', 'BANK12']) AS listed FROM sum_terms) AS r
LEFT JOIN scoped AS t ON {_TERM_TOTAL} AND t.reporting_date = {REPORTING_DATE_SQL}
GROUP BY aggregate_name, listed"""

EXACT_CONTRIBUTOR_COUNTS = f"""{COMMON_CTES}
SELECT aggregate_name, count(DISTINCT bank) AS contributors
FROM sum_terms AS r
LEFT JOIN scoped AS t ON {_TERM_TOTAL} AND t.reporting_date = {REPORTING_DATE_SQL} AND position_value IS NOT NULL
GROUP BY aggregate_name"""

REFRESH_CHANGED_AGGREGATES = f"""{COMMON_CTES},
merged AS (
    SELECT aggregate_name, if(file_id IS NULL, l.equation, u.equation) AS equation,
        file_id IS NOT NULL AND u.equation IS DISTINCT FROM l.equation AS recomputed
    FROM latest AS l FULL JOIN uploaded AS u USING (aggregate_name)
), refreshed AS (SELECT * FROM ({computability_sql("merged")}) WHERE plain_sum)
SELECT aggregate_name, equation, sum(box_total) AS aggregate_result, recomputed
FROM ({reference_terms_sql("refreshed", "aggregate_name, equation, recomputed")}) AS r
LEFT JOIN totals AS t ON {_TERM_TOTAL} AND t.reporting_date = {REPORTING_DATE_SQL}
GROUP BY ALL"""

REPORTING_RUN = f"""{COMMON_CTES},
routed AS (
    SELECT *, if(summation, 'summation', 'subtraction') AS route,
        if(computable AND NOT contains(shape, 'N'), 'stored', 'rejected') AS status
    FROM book WHERE NOT regexp_matches(shape, '[*/]')
), scheduled AS (
    SELECT aggregate_name, route, status,
        unnest(['2024-07-01', '2024-08-01', '2024-09-01']::DATE[]) AS reporting_date
    FROM routed
)
SELECT s.aggregate_name, s.reporting_date, route, status, sum(sign * box_total) AS aggregate_result
FROM scheduled AS s
LEFT JOIN ({reference_terms_sql("routed WHERE status = 'stored'", "aggregate_name")}) AS r
    USING (aggregate_name)
LEFT JOIN totals AS t ON {_TERM_TOTAL} AND t.reporting_date = s.reporting_date
GROUP BY ALL"""

REPORTING_RUN_WITH_RESTART = REPORTING_RUN
