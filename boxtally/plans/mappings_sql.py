"""DuckDB reference queries for the mapping jobs."""

from boxtally.plans.common_sql import (
    DIMENSION_COLUMNS_SQL,
    CELL_JOIN_CONDITION,
    COMMON_CTES,
)
from boxtally.schemas import DIMENSIONS

_NAMED = "named AS (SELECT aggregate_name, summation, unnest(list_distinct(codes)) AS code FROM book)"

LOOKUP_BOX_MAPPING = f"""{COMMON_CTES}, {_NAMED}
SELECT aggregate_name, m.* EXCLUDE dps FROM named JOIN box_mapping AS m ON box_code = code"""

RESOLVE_MAPPINGS = f"""{COMMON_CTES}, {_NAMED}
SELECT aggregate_name, count(DISTINCT code) AS box_count, count(box_code) AS mapping_rows,
    coalesce(string_agg(place, ';' ORDER BY place), '') AS result,
    'unmapped: ' || string_agg(code, ',' ORDER BY code) FILTER (box_code IS NULL) AS error
FROM latest
LEFT JOIN named USING (aggregate_name)
LEFT JOIN (
    SELECT box_code, concat(box_code, '|', table_code, '|', row_code, '|', column_code) AS place
    FROM box_mapping
) ON box_code = code
GROUP BY aggregate_name"""

VALUE_SETS = f"""{_NAMED}, value_sets AS (
    SELECT DISTINCT aggregate_name, unnest({list(DIMENSIONS)}) AS dimension,
        unnest([{DIMENSION_COLUMNS_SQL}]) AS dimension_value
    FROM named JOIN box_mapping ON box_code = code
    WHERE summation
)"""

DIMENSION_VALUE_SETS = f"{COMMON_CTES}, {VALUE_SETS} SELECT * FROM value_sets"

BOX_USAGE = f"""{COMMON_CTES},
mentioned AS (SELECT aggregate_name, unnest(codes) AS box_code FROM book),
overlapping AS (
    SELECT DISTINCT p.box_code, m.box_code AS other
    FROM boxes AS p JOIN boxes AS m ON {CELL_JOIN_CONDITION} AND p.box_code != m.box_code
)
SELECT code AS box_code,
    (SELECT count(*) FROM box_mapping WHERE box_code = code) AS mapping_rows,
    (SELECT count(*) FROM boxes WHERE box_code = code) AS cells,
    (SELECT count(*) FROM overlapping WHERE box_code = code) AS overlapping_boxes,
    (SELECT count(DISTINCT aggregate_name) FROM mentioned WHERE box_code = code) AS aggregates,
    (SELECT count(*) FROM mentioned WHERE box_code = code) AS mentions,
    (SELECT count(*) FROM placed WHERE box_code = code) AS position_rows
FROM (SELECT box_code AS code FROM boxes UNION SELECT box_code FROM mentioned)"""
