"""Small edge-case tables built from hand-written rows and a seeded random generator.

All data is synthetic, including the model replies and the malformed text.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from boxtally.schemas import DIMENSIONS

CODES = [
    "A",
    "B",
    "C",
    "D",
    "a",
    "A ",
    "O'K",
    "X-1/2",
    "",
    "T1.5",
    "£😀",
    "b\\s",
    "p)q",
    "EMPTY",
]
GROUPS = ["LARGEST", "NON-RESIDENT", "SAVERS'", "", "DORMANT", "NO BANKS"]
BANKS = ["BANK10", "BANK11", "BANK12", "B1", "B2", "b1", "", "O'B", "NULL"]
VALUES = [
    None,
    None,
    "",
    "x",
    "y",
    "X",
    "L'O",
    "NULL",
    "a;b SELECT * c",
    "é",
    "😀",
    "\ufffd",
]
DATES = [
    *[date(2024, 9, 1)] * 6,
    *(date(2024, month, 1) for month in (3, 5, 6, 7, 8, 12)),
    *(date(2023, month, 1) for month in (6, 8, 9, 12)),
    date(2024, 6, 30),
    None,
]
START_TIME = datetime(2024, 10, 10, 20)

FAULTY_EQUATIONS = [
    None,
    "",
    " \t\r\n",
    " ",
    "1.5",
    "2+3",
    "[BX.A]+",
    "+[BX.A]",
    "--[BX.A]",
    "[BX.A]+-[BX.B]",
    "[BX.A][BX.B]",
    "[BX.A] [BX.B]",
    "[BX.A]2",
    "[BX.A]*.5",
    "[BX.A]*1.",
    "[BX.A]*1.2.3",
    "()",
    "([BX.A]",
    "[BX.A])+([BX.B]",
    "[BX.A]+()",
    "([BX.A])([BX.B])",
    "2([BX.A])",
    "[BX.A]x([BX.B])",
    "[B.LARGEST] [BX.A]",
    "[B.LARGEST]",
    "[B.G][B.LARGEST][BX.A]",
    "[B.LARGEST]([BX.A])",
    "[[BX.A]",
    "[x[BX.A]+[BX.B]",
    "[][BX.A]",
    "][BX.A]]",
    "[BX.A",
    "[BX.A]-[",
    "[bx.A]",
    "[BX]",
    "[BX.NOPE]+[BX.A]",
    "[B.NOPE][BX.A]",
    "[BX.EMTPY]",
    "[BX.x-1/3]",
    "[BX.£😁]",
    "[BX.far away]",
    "flow([BX.A])",
    "[BX.A]BTFLOW-[BX.B]BNFLOW",
    "[BX.A]overflow",
    "größe([BX.A])",
    "[BX.f(x]",
    "max(abs([BX.A]),0.0)",
    "round2([BX.A]/3)",
    "lag([BX.A],1)",
    "([BX.A],2)",
    "𝐀1.5",
    "v1.5 ([x)] ",
    "é1.5*[BX.A]",
    "[BX.A] − [BX.B]",
    "[BX.A]\n",
    "([BX.p)q]+[BX.A])*2.5",
    'say "1.0"\\\n',
    "١.٥",
]

EXACT_EQUATIONS = [
    "[BX.A]-[BX.A]",
    "[BX.A]+[BX.A]",
    "-(-(-[BX.A]))",
    "[BX.A]-([BX.B]-([BX.C]-[BX.D]))-[BX.A]",
    "0.1*[BX.A]+0.2*[BX.A]-0.3*[BX.A]",
    "[BX.A]/3*3-[BX.A]",
    "[BX.A]/[BX.B]*[BX.B]-[BX.A]",
    "[BX.B]/(0.1*[BX.A]+0.2*[BX.A]-0.3*[BX.A])",
    "[BX.B]/([BX.A]+[BX.C]-[BX.A]-[BX.C])",
    "[BX.A]/0",
    "[BX.A]/0+[BX.B]",
    "[BX.A]/(0.1+0.2-0.3)",
    "[BX.A]*(1/0+2)",
    "[BX.A]+1/0",
    "([BX.EMPTY]+2)*3",
    "[BX.EMPTY]*2+3",
    "-[BX.EMPTY]",
    "0*[BX.EMPTY]",
    "[BX.A]*(1-1)",
    "([BX.A]-[BX.A])*(-[BX.B])",
    "-[BX.A]*[BX.B]",
    "2/[BX.A]",
    "2/[BX.A]/[BX.B]",
    "007.50*[BX.A]",
    "[BX.A]/7.0000001/3.00000001*7.0000001*3.00000001-[BX.A]",
    "[BX.A]/1.23456789012345678+[BX.B]*0.000000000000000000001-[BX.A]/1.23456789012345678",
    "(" * 40 + "[BX.A]" + "-[BX.B])" * 40,
    "+".join(["[BX.C]", "[B.LARGEST][BX.D]STOCK"] * 30),
]

CSV_HEADER = "AGGREGATE_NAME,DESCRIPTION,EQUATION,Functions used,FREQUENCY"
CSV_TEXTS = [
    None,
    "",
    "\ufeff",
    "\n\r\n",
    CSV_HEADER,
    f"{CSV_HEADER}\r\n",
    f'\n\n{CSV_HEADER.lower()}\nU1,"two\r\nlines",[BX.A],,M\r\n\r\nU2,"""",[BX.B],"", \nU1,,[BX.C],,',
    f'\ufeff{CSV_HEADER}\r\n#U3,back\\slash,[BX.A],"end\\",M\n \n""\n,,,,\n,,,,,\n'
    "U4,a,b,c\nU5,a,b,c,d,e\n",
    f'{CSV_HEADER}\n{CSV_HEADER}\n U6 ,"a\n\nb","[BX.A]\n+[BX.B]",null,"\r"\n'
    '"U7","x","[BX.A]-[BX.B]","",""\n',
]

PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    "null",
    "{}",
    "[{}]",
    ' [ {"aggregate_name" : "J1"} ]\n',
    "[[{}]]",
    '{"aggregate_name": "J"}',
    "[{'aggregate_name': 'J'}]",
    '[{"aggregate_name": "J"}',
    '[{"aggregate_name": "J"}] and more',
    "[{}],[{}]",
    "[{}]]",
    "[{}, null]",
    "[{}, 1]",
    '[{}, ""]',
    '[{"AGGREGATE_NAME": "J", "sql_query": "x", "Equation": null, "run_label": null, "z": [1]}]',
    '[{"Equation": {"box_codes": [], "bank_groups": null, "original_equation": "[ 1 ]"}}]',
]

SUM_QUERY_PREFIX = (
    "SELECT SUM(POSITION_VALUE) as aggregate_result FROM bank_positions WHERE "
)
SCRIPTS = [
    None,
    "",
    SUM_QUERY_PREFIX,
    f"{SUM_QUERY_PREFIX}met = NULL",
    f"{SUM_QUERY_PREFIX}met = 'x' AND",
    f"{SUM_QUERY_PREFIX}met = 'x';",
    f"{SUM_QUERY_PREFIX}1 = 1",
    f"{SUM_QUERY_PREFIX}met = 'x' OR met = 'y'",
    f"{SUM_QUERY_PREFIX}(met = 'x' OR cud = 'y')",
    f"{SUM_QUERY_PREFIX}((met = 'x'))",
    f"{SUM_QUERY_PREFIX}met IN ()",
    f"{SUM_QUERY_PREFIX}met IS NOT NULL",
    f"{SUM_QUERY_PREFIX}dps = 'x'",
    f"{SUM_QUERY_PREFIX}reporting_date IS NULL",
    f"{SUM_QUERY_PREFIX}reporting_date = '2024-02-30'",
    f"{SUM_QUERY_PREFIX}reporting_date = '2024-9-1'",
    f"{SUM_QUERY_PREFIX}metIS NULL",
    f"{SUM_QUERY_PREFIX}bank IS NULL",
    f"{SUM_QUERY_PREFIX}bank = 'NULL'",
    f"{SUM_QUERY_PREFIX}bank = 'B1' AND bank = 'B2'",
    f"{SUM_QUERY_PREFIX}met = 'x' AND met = 'y'",
    f"{SUM_QUERY_PREFIX}met IN ('x', 'y', 'x') AND (met = 'x' OR MET is null)",
    f"{SUM_QUERY_PREFIX}(reporting_date = '2024-09-01' OR REPORTING_DATE = '2024-06-30')",
    f"{SUM_QUERY_PREFIX}reporting_date = '2024-09-01' AND reporting_date = '2024-06-01'",
    f"{SUM_QUERY_PREFIX}(met = 'x' OR met = ' AND reporting_date = ''2024-02-30'' OR cud IS NULL')",
    " select\tsum ( position_value )\nAS Aggregate_Result from BANK_POSITIONS where(cud='')\r\n",
]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all input tables, keyed by table name."""
    rng = Random(seed)
    mapping = _make_mapping(rng)
    equations = _make_equations(rng)
    names = [row["aggregate_name"] for row in equations] + ["unknown"]
    positions = [
        _make_position(rng, mapping, position_id) for position_id in range(1500)
    ]
    return {
        "equations": equations,
        "equation_files": _make_uploads(rng, equations),
        "box_mapping": mapping,
        "bank_positions": positions + rng.choices(positions, k=80) + positions[:1] * 40,
        "position_amendments": _make_amendments(rng, mapping),
        "banks": _make_banks(),
        "bank_group_members": _make_group_members(rng),
        "model_replies": _make_replies(rng, names),
        "script_batches": _make_batches(rng),
        "stored_scripts": _make_scripts(rng, equations),
        "run_requests": _make_requests(rng, names),
    }


def _make_cell(rng: Random) -> dict:
    return {
        "met": rng.choice(VALUES[:5]),
        "cud": rng.choice(VALUES[:4]),
        "mpt": rng.choice(VALUES),
    }


def _make_mapping(rng: Random) -> list[dict]:
    rows = [
        {
            "box_code": code,
            "table_code": rng.choice(["T1", "T1", "T2", "", None]),
            "row_code": rng.choice(["R1", "R1", "R2", None]),
            "column_code": rng.choice(["C1", "C2", "C3", None]),
            "dps": "d1",
            **_make_cell(rng),
            "mcy": "never reported" if code == "EMPTY" else None,
        }
        for code in [*CODES, "A", "B", None, None]
    ]
    return [
        *rows,
        rows[0],
        {**rows[1], "dps": "d2"},
        {**rows[2], "box_code": "D", "row_code": "R3"},
    ]


def _make_position(rng: Random, mapping: list[dict], position_id: int) -> dict:
    source = rng.choice(mapping) if rng.random() < 0.8 else _make_cell(rng)
    cents = rng.choice([0, 100, 100, rng.randint(-999, 9999), rng.randint(90, 110)])
    if rng.random() < 0.01:
        cents = rng.randint(10**17, 10**18 - 1)
    return {
        "position_id": position_id,
        "bank": rng.choice([*BANKS, "BANK10", "stranger", None]),
        "reporting_date": rng.choice(DATES),
        **{name: source.get(name) for name in DIMENSIONS if name != "mcy"},
        "position_value": None if rng.random() < 0.1 else Decimal(cents) / 100,
        "received_at": START_TIME
        + timedelta(minutes=15 * rng.randrange(300), microseconds=rng.randrange(2)),
    }


def _make_amendments(rng: Random, mapping: list[dict]) -> list[dict]:
    rows = [
        {
            **_make_position(rng, mapping, rng.choice([0, *range(1450, 1530)])),
            "amendment_id": amendment_id,
            "change_kind": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "UPSERT", None]
            ),
            "received_at": START_TIME + timedelta(seconds=rng.randrange(3)),
        }
        for amendment_id in range(200)
    ]
    new_date_row = {
        **rows[0],
        "amendment_id": 200,
        "position_id": 9999,
        "reporting_date": date(2025, 1, 1),
    }
    return [*rows, *rng.choices(rows, k=20), {**new_date_row, "change_kind": "upsert"}]


def _make_banks() -> list[dict]:
    parents = {
        "BANK10": None,
        "BANK11": "gone",
        "BANK12": "BANK12",
        "B1": "L0",
        "B2": "C7",
        "": "C3",
    }
    parents |= {f"L{i}": f"L{i + 1}" for i in range(70)} | {"L70": "BANK11"}
    parents |= {f"C{i}": f"C{(i + 1) % 9}" for i in range(9)}
    parents |= {"O'B": "b1", "b1": "O'B"}
    return [{"bank": bank, "parent_bank": parent} for bank, parent in parents.items()]


def _make_group_members(rng: Random) -> list[dict]:
    pairs = [(group, bank) for group in GROUPS[:4] for bank in rng.choices(BANKS, k=4)]
    pairs += [
        ("DORMANT", "asleep"),
        ("NO BANKS", None),
        (None, "B1"),
        ("LARGEST", None),
        pairs[0],
    ]
    return [{"bank_group": group, "bank": bank} for group, bank in pairs]


def _make_expression(
    rng: Random, operators: str, literal_prob: float, depth: int
) -> str:
    def make_operand() -> str:
        if rng.random() < literal_prob:
            return rng.choice(["0", "2", "3", "0.1", "0.25", "100.0"])
        if depth and rng.random() < 0.3:
            return f"({_make_expression(rng, operators, literal_prob, depth - 1)})"
        group = f"[B.{rng.choice(GROUPS)}]" if rng.random() < 0.2 else ""
        return f"{group}[BX.{rng.choice(CODES)}]{rng.choice(['', 'STOCK'])}"

    parts = ["-" if "-" in operators and rng.random() < 0.2 else "", make_operand()]
    for _ in range(rng.randrange(4)):
        parts += [rng.choice(operators), make_operand()]
    return rng.choice(["", "", " ", "\n\t"]).join(parts)


def _make_equations(rng: Random) -> list[dict]:
    specs = [
        ("+", 0, 1),
        ("+", 0, 1),
        ("-", 0, 3),
        ("+-", 0, 3),
        ("*/", 0.2, 0),
        ("+-*/", 0.5, 3),
    ]
    texts = [*FAULTY_EQUATIONS, *EXACT_EQUATIONS]
    texts += [
        _make_expression(rng, *spec)
        for spec in [*specs, ("+-*/", 0.1, 2)]
        for _ in range(40)
    ]
    fuzz_tokens = [
        *"[]()+-*/. \n'",
        "[BX.",
        "[B.",
        "[BX.A]",
        "[B.LARGEST]",
        "1",
        "2.5",
        "x",
        "é",
        "flow",
    ]
    texts += [
        "".join(rng.choices(fuzz_tokens, k=rng.randint(1, 12))) for _ in range(300)
    ]
    names = [f"N£{i}" for i in range(len(texts))]
    extra_names = ["HOT"] * 30 + ["hot", "HOT ", "", "", None, None, "😀", "\ufffd"]
    rows = [
        {
            "seq": 2**60 + seq,
            "aggregate_name": name,
            "description": rng.choice([None, "", 'a "quoted",\nline']),
            "equation": text,
            "frequency": rng.choice(["M", "M", "Q", "A", "q ", None]),
        }
        for seq, (name, text) in enumerate(
            zip(names + extra_names, texts + rng.choices(texts, k=len(extra_names)))
        )
    ]
    rng.shuffle(rows)
    return rows


def _make_uploads(rng: Random, equations: list[dict]) -> list[dict]:
    texts = list(CSV_TEXTS)
    for _ in range(12):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow(CSV_HEADER.split(","))
        for row in rng.choices(equations[:90], k=12):
            equation = rng.choice([row, rng.choice(equations)])["equation"]
            writer.writerow(
                [
                    row["aggregate_name"],
                    row["description"],
                    equation,
                    None,
                    row["frequency"],
                ]
            )
        texts.append(buffer.getvalue())
    return [
        {
            "file_id": i - 7,
            "file_name": "upload.csv",
            "uploaded_at": START_TIME,
            "csv_text": text,
        }
        for i, text in enumerate(texts)
    ]


def _quote_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _make_replies(rng: Random, names: list[str | None]) -> list[dict]:
    def make_fragment() -> str:
        codes = ",\n".join(
            map(_quote_literal, rng.choices([*CODES, "NOPE"], k=rng.randint(1, 3)))
        )
        lookup_sql = f"SELECT * FROM box_mapping WHERE box_code IN ({codes})"
        return rng.choice(
            [
                f"{lookup_sql};",
                f"{lookup_sql} ;",
                f"{lookup_sql} LIMIT 1;",
                lookup_sql,
                f"{lookup_sql.lower()};",
                f"SELECT*from BOX_MAPPING\nwhere Box_Code in({codes});",
                "SELECT * FROM (SELECT * FROM bank_positions) WHERE met = 'a;b';",
                "SELECT * FROM box_mapping WHERE box_code IN ();",
                "SELECT 'A''B;",
                "SELECT 'A''';",
                "SELECT whichever you'd like; it's fine.",
                "No statement here.",
            ]
        )

    return [
        {
            "reply_id": reply_id,
            "prompt_stage": rng.choice(
                ["lookup", "lookup", "filter", "filter", "other"]
            ),
            "prompt_version": rng.choice([1, 2, None, reply_id]),
            "replied_at": START_TIME,
            "aggregate_names": (
                None if reply_id % 17 == 0 else rng.choices(names, k=rng.randrange(5))
            ),
            "reply_text": (
                None
                if reply_id % 13 == 0
                else "\n".join(make_fragment() for _ in range(reply_id % 5))
            ),
        }
        for reply_id in range(120)
    ]


def _make_batches(rng: Random) -> list[dict]:
    def make_record() -> dict:
        fields = {
            "aggregate_name": rng.choice(["J£", None]),
            "Equation": {
                "original_equation": _make_expression(rng, "+", 0, 0),
                "box_codes": rng.choices(CODES, k=3),
                "bank_groups": [],
            },
            "SQL_Query": "SELECT *\nFROM bank_positions WHERE mpt = 'a;b SELECT * c';",
            "REPORTING_DATE": "01/09/2024",
            "run_label": rng.choice(["rerun", ""]),
        }
        return dict(rng.sample(sorted(fields.items()), rng.randint(3, 5)))

    payloads = PAYLOADS + [
        json.dumps(
            [make_record(), make_record()], indent=indent, ensure_ascii=ensure_ascii
        )
        for indent in (None, 4)
        for ensure_ascii in (True, False, True, False)
    ]
    return [
        {"batch_id": batch_id, "created_at": START_TIME, "payload": payload}
        for batch_id, payload in enumerate(payloads)
    ]


def _make_scripts(rng: Random, equations: list[dict]) -> list[dict]:
    def make_clause(column: str, values: list) -> str:
        predicates = (
            (
                f"{column} IS NULL"
                if value is None
                else f"{column} = {_quote_literal(str(value))}"
            )
            for value in rng.choices(values, k=rng.randint(1, 5))
        )
        return f"({' OR '.join(predicates)})"

    column_values = {
        "MET": VALUES[:5],
        "cud": VALUES[:4],
        "mpt": VALUES,
        "bank": [*BANKS, None],
    }
    column_values["REPORTING_DATE"] = DATES[:-1]
    scripts = SCRIPTS + [
        SUM_QUERY_PREFIX
        + " AND ".join(
            make_clause(*pair)
            for pair in rng.choices(list(column_values.items()), k=n_clauses)
        )
        for n_clauses in [1, 2, 3, 4] * 40
    ]
    return [
        {
            "script_id": script_id,
            "aggregate_name": row["aggregate_name"],
            "original_equation": rng.choice(
                [row["equation"], _make_expression(rng, "+", 0, 0)]
            ),
            "sql_query": script,
            "reporting_date": rng.choice([*DATES, date(2020, 1, 1)]),
            "prompt_version": rng.choice([1, 2, None]),
            "created_at": rng.choice(
                [START_TIME, START_TIME + timedelta(days=1), None]
            ),
            "review_verdict": rng.choice(["accepted", "rejected", "Rejected", None]),
        }
        for script_id, (script, row) in enumerate(
            zip(scripts, rng.choices(equations[:40], k=len(scripts)))
        )
    ]


def _make_requests(rng: Random, names: list[str | None]) -> list[dict]:
    requests = [
        {
            "aggregate_name": rng.choice(names),
            "reporting_date": rng.choice([*DATES, date(2020, 1, 1)]),
            "bank_list": rng.choice(
                [None, rng.choices([*BANKS, None], k=rng.randrange(7))]
            ),
        }
        for _ in range(600)
    ]
    return [
        {"request_id": request_id, "requested_at": START_TIME, **row}
        for request_id, row in enumerate(requests + requests[:99])
    ]
