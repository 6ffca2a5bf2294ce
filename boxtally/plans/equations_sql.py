"""DuckDB reference queries for the equation jobs."""

from boxtally.plans.common_sql import (
    BRACKET_PATTERN,
    NUMBER_PATTERN,
    REFERENCE_PATTERN,
    CELL_JOIN_CONDITION,
    COMMON_CTES,
    box_code_sql,
    equation_metadata_sql,
    bank_group_sql,
    join_list_sql,
    quote_literal_sql,
)

FUNCTIONS_AND_TAGS = join_list_sql(
    "list_sort(list_distinct(functions || [replace(w, 'BN', 'BT') FOR w IN markers]))"
)
METADATA = f"""aggregate_name, equation AS original_equation, {join_list_sql("symbols")} AS operators,
    {join_list_sql("codes")} AS box_codes, {join_list_sql("group_names")} AS bank_groups, execution_order,
    {FUNCTIONS_AND_TAGS} AS aggfunction, description, frequency"""

HAS_DECIMAL = r"regexp_matches(equation, '(^|[^\pL\pN_])[0-9]+\.[0-9]+($|[^\pL\pN_])')"

# Encode each lexeme in `marks` as one type character, match token boundaries on the encoded string,
# then slice `marks` to recover each token's text.
_TOKENS = rf"""
marked AS (
    SELECT seq, aggregate_name,
        regexp_extract_all(equation, '(?s){REFERENCE_PATTERN}|{BRACKET_PATTERN}|{NUMBER_PATTERN}|.') AS marks
    FROM equations
), lettered AS (
    SELECT *, regexp_extract_all(array_to_string(
        [CASE WHEN regexp_full_match(m, '{REFERENCE_PATTERN}') THEN 'R'
              WHEN regexp_full_match(m, '{NUMBER_PATTERN}') THEN 'N'
              WHEN m IN ('+', '-', '*', '/') THEN 'O'
              WHEN m IN ('(', ')') THEN m
              WHEN regexp_full_match(m, '[ \t\r\n]') THEN ' '
              ELSE '?' END FOR m IN marks], ''), '\([^)]*\)|.') AS units
    FROM marked
), runs AS (
    SELECT seq, aggregate_name, marks, unnest(runs) AS run, generate_subscripts(runs, 1) AS run_no
    FROM (
        SELECT *, regexp_extract_all(
            array_to_string([if(u IN ('(', ')'), '?', u) FOR u IN units], ''),
            '\([^)]*\)|\?(?: *\?)*|.'
        ) AS runs
        FROM lettered
    )
), tokens AS (
    SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY run_no) - 1)::INT AS pos,
        aggregate_name, marks[stop - length(run) + 1:stop] AS marks,
        CASE run[1] WHEN 'R' THEN 'Subquery' WHEN '(' THEN 'ParenthesisExpression'
            WHEN 'N' THEN 'Constant' WHEN 'O' THEN 'Operator' ELSE 'Unknown' END AS part_type
    FROM (
        SELECT *, (sum(length(run)) OVER (PARTITION BY seq ORDER BY run_no))::INT AS stop FROM runs
    )
    WHERE run != ' '
)"""

PREPROCESS_EQUATIONS = (
    f"SELECT seq, {METADATA} FROM ({equation_metadata_sql('equations')})"
)

PREPROCESS_FLOW_FILES = f"{COMMON_CTES} SELECT file_id, {METADATA} FROM ({equation_metadata_sql('csv_records')})"

MERGE_EQUATION_UPLOADS = f"""{COMMON_CTES}
SELECT u.aggregate_name, u.description, u.equation, u.functions_used, u.frequency,
    CASE WHEN l.aggregate_name IS NULL THEN 'inserted'
         WHEN (u.description, u.equation, u.functions_used, u.frequency) IS NOT DISTINCT FROM
              (l.description, l.equation, l.functions_used, l.frequency) THEN 'unchanged'
         ELSE 'updated' END AS outcome,
    u.file_id
FROM uploaded AS u LEFT JOIN latest AS l ON l.aggregate_name = u.aggregate_name
UNION ALL
SELECT aggregate_name, description, equation, functions_used, frequency, 'kept', NULL
FROM latest ANTI JOIN uploaded USING (aggregate_name)"""

LATEST_DEFINITION = (
    f"{COMMON_CTES} SELECT aggregate_name, * EXCLUDE aggregate_name FROM latest"
)

LIMIT_EQUATIONS = "SELECT * FROM equations ORDER BY seq LIMIT 100"

DEFINITION_CHANGES = f"""
SELECT seq, aggregate_name, previous_seq, equation IS DISTINCT FROM previous_text AS text_changed,
    {join_list_sql("list_sort(list_distinct([c FOR c IN codes IF c NOT IN before]))")} AS added_boxes,
    {join_list_sql("list_sort(list_distinct([c FOR c IN before IF c NOT IN codes]))")} AS removed_boxes
FROM (
    SELECT seq, aggregate_name, equation, codes, lag(seq) OVER w AS previous_seq,
        lag(equation) OVER w AS previous_text, lag(codes) OVER w AS before
    FROM ({equation_metadata_sql("equations")})
    WINDOW w AS (PARTITION BY aggregate_name ORDER BY seq)
)
WHERE aggregate_name IS NOT NULL AND previous_seq IS NOT NULL"""

FILTER_REQUESTED_SUMMATIONS = f"""{COMMON_CTES}
SELECT aggregate_name, seq, equation AS original_equation, execution_order,
    {join_list_sql("codes")} AS box_codes, requests
FROM book
JOIN (SELECT aggregate_name, count(*) AS requests FROM run_requests GROUP BY ALL)
    USING (aggregate_name)
WHERE summation"""

EQUATION_PARTS_JSON = f"""WITH {_TOKENS},
documents AS (
    SELECT seq, list(pos ORDER BY pos) AS execution_order, list({{
        part: array_to_string(marks, ''),
        type: part_type,
        bank: [{bank_group_sql("m")} FOR m IN marks
               IF regexp_full_match(m, '{REFERENCE_PATTERN}') AND starts_with(m, '[B.')],
        sql: CASE WHEN part_type NOT IN ('Operator', 'Unknown') THEN array_to_string([if(
            regexp_full_match(m, '{REFERENCE_PATTERN}'),
            '(SELECT * FROM box_mapping where box_code IN (' || {quote_literal_sql(box_code_sql("m"))} || '))',
            m
        ) FOR m IN marks], '') END
    }} ORDER BY pos) AS parts
    FROM tokens GROUP BY seq
)
SELECT e.*, to_json({{
    parts: coalesce(parts, []), execution_order: coalesce(execution_order, [])
}})::VARCHAR AS parsed_dictionary
FROM equations AS e LEFT JOIN documents USING (seq)"""

PARSE_CONSTANT_EQUATIONS = f"{EQUATION_PARTS_JSON} WHERE {HAS_DECIMAL}"

EQUATION_TOKENS = f"""WITH {_TOKENS}
SELECT seq, pos, aggregate_name, array_to_string(marks, '') AS part, part_type FROM tokens"""

TOKEN_REFERENCES = f"""WITH {_TOKENS}
SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY pos, place) - 1)::INT AS ref_no,
    aggregate_name, pos, {bank_group_sql("mark")} AS bank_group, {box_code_sql("mark")} AS box_code,
    nullif(string_split(mark, ']')[-1], '') AS suffix
FROM (SELECT *, unnest(marks) AS mark, generate_subscripts(marks, 1) AS place FROM tokens)
WHERE regexp_full_match(mark, '{REFERENCE_PATTERN}')"""

VALIDATE_EQUATIONS = f"""{COMMON_CTES}
SELECT aggregate_name, 'empty_equation' AS issue, '' AS detail FROM book WHERE shape = ''
UNION SELECT aggregate_name, 'unsupported_function', unnest(functions || markers) FROM book
UNION SELECT aggregate_name, 'malformed', '' FROM book
    WHERE shape != '' AND len(functions) = 0 AND NOT well_formed
UNION SELECT aggregate_name, 'unmapped_box', box_code
    FROM (SELECT aggregate_name, unnest(codes) AS box_code FROM book)
    ANTI JOIN box_mapping USING (box_code)
UNION SELECT aggregate_name, 'unknown_bank_group', bank_group
    FROM (SELECT aggregate_name, unnest(group_names) AS bank_group FROM book)
    ANTI JOIN bank_group_members USING (bank_group)"""

DOUBLE_COUNTED_REFERENCES = f"""{COMMON_CTES},
shared AS (
    SELECT p.box_code AS first_box, m.box_code AS second_box, count(*) AS shared_cells
    FROM boxes AS p JOIN boxes AS m ON {CELL_JOIN_CONDITION} GROUP BY ALL
)
SELECT a.aggregate_name, a.ref_no AS first_ref, b.ref_no AS second_ref, shared.*
FROM sum_terms AS a
JOIN sum_terms AS b ON a.aggregate_name = b.aggregate_name AND a.ref_no < b.ref_no
JOIN shared ON first_box = a.box_code AND second_box = b.box_code
WHERE a.bank_group IS NULL OR b.bank_group IS NULL OR EXISTS (
    SELECT 1 FROM members AS x JOIN members AS y USING (bank)
    WHERE x.bank_group = a.bank_group AND y.bank_group = b.bank_group
)"""

EQUIVALENT_AGGREGATES = f"""{COMMON_CTES}
SELECT aggregate_name, min(aggregate_name) OVER w AS canonical_name,
    count(*) OVER w AS class_size, len(terms) AS reference_count
FROM (
    SELECT aggregate_name, list((box_code, bank_group) ORDER BY box_code, bank_group) AS terms
    FROM sum_terms GROUP BY ALL
)
WINDOW w AS (PARTITION BY terms)
QUALIFY class_size > 1"""
