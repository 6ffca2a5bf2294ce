"""DuckDB reference queries for the position jobs."""

from boxtally.plans.common_sql import (
    DIMENSION_COLUMNS_SQL,
    REPORTING_DATE_SQL,
    CELL_JOIN_CONDITION,
    COMMON_CTES,
)

STANDING = """standing AS (
    SELECT * FROM position_amendments WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY position_id ORDER BY received_at DESC, amendment_id DESC
    ) = 1
)"""

AMENDED = f"""{STANDING}, amended AS (
    SELECT DISTINCT * FROM bank_positions ANTI JOIN standing USING (position_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE change_kind FROM standing WHERE change_kind = 'upsert'
)"""

_BANK_TOTALS = """bank_totals AS (
    SELECT bank, box_code, reporting_date, sum(position_value) AS bank_total
    FROM placed
    WHERE bank IS NOT NULL AND reporting_date IS NOT NULL AND position_value IS NOT NULL
    GROUP BY ALL
)"""

BANK_TOTALS = f"{COMMON_CTES}, {_BANK_TOTALS} SELECT * FROM bank_totals"

LOAD_POSITIONS = f"""{COMMON_CTES}
SELECT reporting_date, status, count(*) AS position_rows, sum(position_value) AS total_value
FROM (
    SELECT *,
        CASE WHEN row_number() OVER (PARTITION BY position_id) > 1 THEN 'repeat'
             WHEN reporting_date IS NULL THEN 'no_date'
             WHEN day(reporting_date) != 1 THEN 'off_calendar'
             WHEN bank IS NULL OR bank NOT IN (SELECT bank FROM banks) THEN 'unknown_bank'
             WHEN position_value IS NULL THEN 'no_value'
             WHEN position_id NOT IN (SELECT position_id FROM placed) THEN 'unmapped'
             ELSE 'accepted' END AS status
    FROM bank_positions
)
GROUP BY ALL"""

MERGE_POSITION_AMENDMENTS = f"WITH {AMENDED} SELECT * FROM amended"

MATCH_POSITIONS_EXACT = f"""{COMMON_CTES}
SELECT position_id, box_code, bank, reporting_date, position_value FROM placed"""

UNMAPPED_POSITIONS = f"""{COMMON_CTES}
SELECT {DIMENSION_COLUMNS_SQL}, count(*) AS position_rows, count(DISTINCT bank) AS bank_count,
    sum(position_value) AS total_value, min(reporting_date) AS first_date,
    max(reporting_date) AS last_date
FROM bank_positions ANTI JOIN placed USING (position_id)
GROUP BY ALL"""

FILTER_BANK_GROUP = f"""
SELECT * FROM bank_positions
WHERE reporting_date = {REPORTING_DATE_SQL} AND bank IN (
    SELECT bank FROM bank_group_members WHERE bank_group IN ('LARGEST', 'NON-RESIDENT')
)"""

BOX_TOTALS = f"{COMMON_CTES} SELECT * FROM totals"

FORM_ROLLUP = f"""
WITH places AS (
    SELECT * FROM box_mapping WHERE box_code || table_code || row_code || column_code IS NOT NULL
), grains AS (
    SELECT 'column' AS grain, table_code, row_code, column_code, {DIMENSION_COLUMNS_SQL} FROM places
    UNION SELECT 'row', table_code, row_code, NULL, {DIMENSION_COLUMNS_SQL} FROM places
    UNION SELECT 'table', table_code, NULL, NULL, {DIMENSION_COLUMNS_SQL} FROM places
)
SELECT reporting_date, grain, table_code, row_code, column_code, count(*) AS position_rows,
    sum(position_value) AS total_value
FROM bank_positions AS p JOIN grains AS m ON {CELL_JOIN_CONDITION}
WHERE reporting_date IS NOT NULL
GROUP BY ALL"""

MISSING_RETURNS = f"""{COMMON_CTES},
filed AS (
    SELECT DISTINCT reporting_date AS filed_for, bank, table_code
    FROM bank_positions AS p JOIN box_mapping AS m ON {CELL_JOIN_CONDITION}
), missing AS (
    SELECT reporting_date, bank, table_code
    FROM dates JOIN filed ON filed_for = reporting_date - INTERVAL 3 MONTH
    WHERE day(reporting_date) = 1
    EXCEPT SELECT * FROM filed
)
SELECT reporting_date, bank, table_code, max(filed_for) AS last_filed
FROM missing JOIN filed USING (bank, table_code)
WHERE filed_for < reporting_date
GROUP BY ALL"""

TOP_BOX_CONTRIBUTORS = f"""{COMMON_CTES}, {_BANK_TOTALS}
SELECT box_code, reporting_date,
    (row_number() OVER (box ORDER BY abs(bank_total) DESC, bank))::INT AS place, bank, bank_total,
    abs(bank_total)::DOUBLE / nullif(sum(abs(bank_total)) OVER box, 0)::DOUBLE AS share
FROM bank_totals
WINDOW box AS (PARTITION BY box_code, reporting_date)
QUALIFY place <= 3"""

POSITION_OUTLIERS = f"""{COMMON_CTES}, {_BANK_TOTALS}
SELECT bank, box_code, reporting_date, bank_total, middle::DOUBLE AS median_total,
    spread::DOUBLE AS median_deviation
FROM (
    SELECT *, median(abs(bank_total - middle)) OVER (PARTITION BY bank, box_code) AS spread
    FROM (
        SELECT *, median(bank_total::DECIMAL(30, 4)) OVER history AS middle
        FROM bank_totals
        WINDOW history AS (PARTITION BY bank, box_code)
        QUALIFY count(*) OVER history >= 6
    )
)
WHERE spread > 0 AND abs(bank_total - middle) > 10 * spread"""

CONSOLIDATE_BANK_OWNERSHIP = f"""{COMMON_CTES},
owners AS (
    SELECT bank, if(parent_bank IN (SELECT bank FROM banks), parent_bank, bank) AS above FROM banks
), chain AS (
    SELECT * FROM owners
    UNION SELECT chain.bank, owners.above FROM chain JOIN owners ON owners.bank = chain.above
), tops AS (
    SELECT bank, min(above) AS top_bank FROM chain
    WHERE above IN (SELECT bank FROM chain WHERE bank = above)
    GROUP BY bank
)
SELECT top_bank, box_code, count(DISTINCT bank) AS bank_count, sum(position_value) AS box_total
FROM placed JOIN tops USING (bank)
WHERE reporting_date = {REPORTING_DATE_SQL}
GROUP BY ALL"""
