"""DuckDB SQL for the expected contents of each streaming table after all input is processed."""

from boxtally.plans.common_sql import (
    COMMON_CTES,
    join_list_sql,
    reference_join_condition,
)
from boxtally.plans.positions_sql import STANDING

STREAM_BOX_TOTALS = f"""{COMMON_CTES}
SELECT box_code, reporting_date, count(*) AS position_count, sum(position_value) AS box_total,
    max(received_at) AS last_received
FROM (SELECT DISTINCT * FROM placed WHERE reporting_date IS NOT NULL)
GROUP BY ALL"""

STREAM_FLASH_AGGREGATES = f"""{COMMON_CTES},
valued AS (
    SELECT box_code, bank_group, reporting_date, sum(position_value) AS total,
        max(received_at) AS last_received
    FROM scoped WHERE reporting_date IS NOT NULL AND position_value IS NOT NULL
    GROUP BY ALL
)
SELECT aggregate_name, reporting_date, sum(total) AS aggregate_result, max(last_received) AS as_of
FROM sum_terms AS r JOIN valued AS t ON {reference_join_condition("r", "t")}
GROUP BY ALL"""

STREAM_ARRIVAL_MONITOR = """
SELECT received_at::DATE AS arrival_day, reporting_date, count(*) AS position_rows,
    count(*) - count(DISTINCT position_id) AS repeated_rows, count(DISTINCT bank) AS bank_count,
    sum(position_value) AS total_value
FROM bank_positions GROUP BY ALL"""

STREAM_SUBMISSIONS = """
SELECT bank, min(received_at) AS first_received, max(received_at) AS last_received,
    count(*) AS position_rows, sum(position_value) AS total_value
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY bank ORDER BY received_at) AS submission
    FROM (
        SELECT *,
            received_at - lag(received_at) OVER (PARTITION BY bank ORDER BY received_at) AS pause
        FROM bank_positions WHERE bank IS NOT NULL
    )
)
GROUP BY bank, submission"""

STREAM_POSITION_AMENDMENTS = f"""WITH {STANDING}
SELECT s.position_id, amendment_id, change_kind, p.position_id IS NOT NULL AS known,
    p.position_value AS old_value, if(change_kind = 'upsert', s.position_value, NULL) AS new_value,
    (SELECT count(DISTINCT a.amendment_id) FROM position_amendments AS a
     WHERE a.position_id = s.position_id AND a.change_kind IN ('upsert', 'delete')) AS amendments
FROM standing AS s
LEFT JOIN (SELECT DISTINCT position_id, position_value FROM bank_positions) AS p
    ON p.position_id = s.position_id"""

STREAM_EQUATION_METADATA = f"""{COMMON_CTES}
SELECT aggregate_name, seq, equation AS original_equation, {join_list_sql("codes")} AS box_codes,
    execution_order, versions
FROM book"""

STREAM_EXTRACT_STATEMENTS = f"{COMMON_CTES} SELECT * FROM entries"
