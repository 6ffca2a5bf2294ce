"""Shared DuckDB SQL fragments and CTEs for the jobs' reference queries.

The SQL favors directness over scalability and shares no patterns with the Spark code, so it serves
as an independent check.
"""

from boxtally.plans.defaults import REPORTING_DATE
from boxtally.schemas import DIMENSIONS

REPORTING_DATE_SQL = f"DATE '{REPORTING_DATE}'"
DIMENSION_COLUMNS_SQL = ", ".join(DIMENSIONS)
CELL_JOIN_CONDITION = " AND ".join(
    f"p.{name} IS NOT DISTINCT FROM m.{name}" for name in DIMENSIONS
)

BRACKET_PATTERN = r"\[[^\]]+\]"
REFERENCE_PATTERN = r"(?:\[B\.[^\]]*\])?\[BX\.[^\]]*\][A-Za-z]*"
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def bank_group_sql(reference: str) -> str:
    """Return SQL that extracts the bank group from a reference string."""
    return f"CASE WHEN starts_with({reference}, '[B.') THEN split_part({reference}, ']', 1)[4:] END"


def box_code_sql(reference: str) -> str:
    """Return SQL that extracts the box code from a reference string."""
    return f"string_split({reference}, ']')[-2][5:]"


def quote_literal_sql(value: str) -> str:
    """Return SQL that quotes and escapes a value as a string literal."""
    return f"'''' || replace({value}, '''', '''''') || ''''"


def join_list_sql(items: str, separator: str = ",") -> str:
    """Return SQL that joins a list into a delimited string, or '' if the list is empty."""
    return f"coalesce(array_to_string({items}, '{separator}'), '')"


def equation_metadata_sql(source: str) -> str:
    """Return a query that adds metadata parsed from ``equation`` to each row of ``source``.

    ``marks`` holds the tokens (references, numbers and other characters), and ``shape`` encodes
    each token's type as one character.
    """
    return rf"""
    WITH cut AS (
        SELECT *, coalesce(equation, '') AS text,
            regexp_extract_all(text, '{BRACKET_PATTERN}') AS brackets,
            regexp_extract_all(text, '{REFERENCE_PATTERN}|{BRACKET_PATTERN}|{NUMBER_PATTERN}|[^ \t\r\n]') AS marks
        FROM {source}
    ), listed AS (
        SELECT *,
            [b[5:-2] FOR b IN brackets IF starts_with(b, '[BX.')] AS codes,
            list_sort(list_distinct([b[4:-2] FOR b IN brackets IF starts_with(b, '[B.')]))
                AS group_names,
            list_sort(list_distinct([m FOR m IN marks IF m IN ('+', '-', '*', '/')])) AS symbols,
            regexp_extract_all(text, '([\pL\pN_]+)\(', 1) AS functions,
            [w FOR w IN ['flow', 'BTFLOW', 'BNFLOW'] IF contains(text, w)] AS markers,
            [CASE WHEN regexp_full_match(m, '{REFERENCE_PATTERN}') THEN 'R'
                  WHEN regexp_full_match(m, '{NUMBER_PATTERN}') THEN 'N'
                  WHEN m IN ('+', '-', '*', '/', '(', ')') THEN m
                  ELSE '?' END FOR m IN marks] AS letters
        FROM cut
    ), shaped AS (
        SELECT *, {join_list_sql("letters", "")} AS shape FROM listed
    ), nested AS (
        SELECT *, [length(replace(shape[:i], ')', '')) - length(replace(shape[:i], '(', ''))
                   FOR i IN range(1, length(shape) + 1)] AS depths
        FROM shaped
    )
    SELECT *,
        NOT regexp_matches(shape, '[-*/]') AS summation,
        contains(shape, 'R') AND list_min(depths) >= 0 AND depths[-1] = 0
            AND regexp_full_match(shape, '-?(\(-?)*[RN]\)*([-+*/](\(-?)*[RN]\)*)*') AS well_formed,
        CASE WHEN len(symbols) > 1 THEN 'see execution order'
             WHEN symbols = ['+'] THEN 'summation'
             WHEN symbols = ['-'] THEN 'subtraction'
             WHEN symbols = ['*'] THEN 'multiplication'
             WHEN symbols = ['/'] THEN 'division'
             ELSE 'single box code Aggregate' END AS execution_order
    FROM nested"""


def computability_sql(source: str) -> str:
    """Return the ``equation_metadata_sql`` query with ``computable`` and ``plain_sum`` flags."""
    return f"""
    SELECT *, computable AND summation AND NOT contains(shape, 'N') AS plain_sum
    FROM (
        SELECT *,
            well_formed AND len(functions) + len(markers) = 0
            AND list_has_all((SELECT coalesce(list(DISTINCT box_code), []) FROM box_mapping), codes)
            AND list_has_all(
                (SELECT coalesce(list(DISTINCT bank_group), []) FROM bank_group_members),
                group_names
            ) AS computable
        FROM ({equation_metadata_sql(source)})
    )"""


def reference_terms_sql(source: str, keys: str) -> str:
    """Return a query that explodes ``equation_metadata_sql`` rows into one row per reference.

    ``sign`` is the reference's sign in a subtraction.
    """
    return f"""
    SELECT {keys}, ref_no, {bank_group_sql("term.mark")} AS bank_group, {box_code_sql("term.mark")} AS box_code,
        1 - 2 * (term.minus_signs % 2) AS sign
    FROM (
        SELECT {keys}, unnest(found) AS term, (generate_subscripts(found, 1) - 1)::INT AS ref_no
        FROM (
            SELECT {keys},
                [{{mark: marks[i], minus_signs: CASE WHEN summation THEN 0 ELSE len(
                    [j FOR j IN range(1, i) IF letters[j] = '-' AND (j + 1 = i
                     OR letters[j + 1] = '(' AND list_min(depths[j + 1:i]) > depths[j])]) END}}
                 FOR i IN range(1, len(marks) + 1) IF letters[i] = 'R'] AS found
            FROM {source}
        )
    )"""


def scoped_positions_sql(positions_table: str) -> str:
    """Return a query with one row per position, box and bank group (null means all banks)."""
    return f"""
    SELECT p.position_id, p.bank, p.reporting_date, p.position_value, p.received_at, m.box_code,
        unnest(list_append(g.member_of, NULL)) AS bank_group
    FROM {positions_table} AS p
    JOIN boxes AS m ON {CELL_JOIN_CONDITION}
    LEFT JOIN (SELECT bank, list(bank_group) AS member_of FROM members GROUP BY bank) AS g
        ON g.bank = p.bank"""


def reference_join_condition(term_alias: str, total_alias: str) -> str:
    """Return the condition that joins a term on box code and, null-safely, on bank group."""
    return (
        f"{term_alias}.box_code = {total_alias}.box_code "
        f"AND {term_alias}.bank_group IS NOT DISTINCT FROM {total_alias}.bank_group"
    )


# Shared CTEs prepended to queries; DuckDB evaluates only those that a query references.
COMMON_CTES = rf"""
WITH RECURSIVE latest AS (
    SELECT *, count(*) OVER (PARTITION BY aggregate_name) AS versions
    FROM equations
    WHERE aggregate_name IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY aggregate_name)
),
book AS ({computability_sql("latest")}),
sums AS (SELECT * FROM book WHERE plain_sum),
sum_terms AS ({reference_terms_sql("sums", "aggregate_name")}),
boxes AS (SELECT DISTINCT box_code, {DIMENSION_COLUMNS_SQL} FROM box_mapping WHERE box_code IS NOT NULL),
members AS (
    SELECT DISTINCT * FROM bank_group_members WHERE bank_group IS NOT NULL AND bank IS NOT NULL
),
dates AS (SELECT DISTINCT reporting_date FROM bank_positions WHERE reporting_date IS NOT NULL),
placed AS (SELECT p.*, m.box_code FROM bank_positions AS p JOIN boxes AS m ON {CELL_JOIN_CONDITION}),
scoped AS ({scoped_positions_sql("bank_positions")}),
totals AS (
    SELECT box_code, reporting_date, bank_group, count(*) AS position_rows,
        count(DISTINCT bank) AS bank_count, sum(position_value) AS box_total
    FROM scoped WHERE reporting_date IS NOT NULL GROUP BY ALL
),
sum_values AS (
    SELECT r.aggregate_name, d.reporting_date, sum(box_total) AS aggregate_result,
        coalesce(sum(position_rows), 0)::BIGINT AS position_rows
    FROM sum_terms AS r
    JOIN dates AS d ON true
    LEFT JOIN totals AS t ON {reference_join_condition("r", "t")} AND t.reporting_date = d.reporting_date
    GROUP BY ALL
),
csv_lines AS (
    SELECT file_id, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS record_no
    FROM (
        SELECT file_id, [line FOR line IN regexp_extract_all(
            ltrim(csv_text, chr(65279)) || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1
        ) IF line != ''] AS lines
        FROM equation_files
    )
),
csv_records AS (
    SELECT file_id, record_no, f[1] AS aggregate_name, f[2] AS description, f[3] AS equation,
        f[4] AS functions_used, f[5] AS frequency
    FROM (
        SELECT *, [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
                   FOR x IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS f
        FROM csv_lines WHERE record_no > 0
    )
    WHERE len(f) = 5
),
uploaded AS (
    SELECT * FROM csv_records WHERE aggregate_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY aggregate_name ORDER BY file_id DESC, record_no DESC
    ) = 1
),
replies AS (
    SELECT *, coalesce(if(
        prompt_stage = 'lookup',
        regexp_extract_all(reply_text, '(?s)SELECT.*?;'),
        regexp_extract_all(reply_text, '(?s)SELECT \*.*?;')
    ), []) AS found
    FROM model_replies WHERE prompt_stage IN ('lookup', 'filter')
),
entries AS (
    SELECT reply_id, (place - 1)::INT AS pos, prompt_stage, prompt_version, aggregate_name,
        found[place] AS sql_query
    FROM (
        SELECT *, unnest(aggregate_names) AS aggregate_name,
            generate_subscripts(aggregate_names, 1) AS place
        FROM replies
    )
),
handed_over AS (
    SELECT batch_id, (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) AS record
    FROM (
        SELECT batch_id, json_extract(if(json_valid(payload), payload, NULL), '$[*]') AS records
        FROM script_batches
    )
    WHERE len([r FOR r IN records IF json_type(r) IS DISTINCT FROM 'OBJECT']) = 0
)"""
