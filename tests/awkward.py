"""Generate a small snapshot in which nearly every value is an edge case.

All ids, texts and files are synthetic test data, and many are deliberately corrupted.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow as pa

from loanlens.datasets import DATASETS
from loanlens.operators.rules import (
    BETWEEN,
    MATCH,
    NOT_NULL,
    PLAIN_TEXT_PATTERN,
    UNIQUE,
)
from tests.support import create_arrow_table, write_table

_MISSING_VALUES = [None, "", "n/a", "NaN", "#N/A N/A"]
_DOUBLE_PRECISION_LIMIT = 2**53

_CUSTOMER_IDS = [
    *(rf"b'\xa3C-{number}\n'" for number in range(30)),
    # Alternative encodings of C1, ids that differ in case, and ids that look null or numeric.
    *(r"b'\x431'", r'b"\103\61"', r"b'\503_1'", "b'c1'", "b'NA'", "b'null'", "b'007'"),
    *(r"b'\\x41'", r"b'\q\8'", 'b"it\'s"', r"b'it\'s'", "b'" + "z" * 300 + "'"),
    # Ids with no alphanumeric characters, and malformed ids.
    *("b''", r"b'\xff-'", "b'_'"),
    *(
        "plain",
        "b'open",
        r"b'\x4'",
        "b'é'",
        " b'C1'",
        "b'C1'\n",
        "b'a'b'",
        "B'C1'",
        None,
        "",
        "NA",
    ),
]
_FREE_TEXT = [
    *(
        "Clerk",
        " clerk ",
        'say "hi"',
        '"',
        "a,b",
        "back\\slash\\",
        "#tag",
        "tab\t",
        "café 🙂",
    ),
    *(
        "two\nlines",
        "crlf\r\nlines",
        "lone\rreturn",
        "no\xa0break\x1c",
        " ",
        "None",
        "n/a ",
    ),
    *(
        "x" * 255,
        "x" * 255 + " ",
        "🙂" * 255,
        'long "quoted" ' * 2000,
        *_MISSING_VALUES,
    ),
]
_NUMBER_TEXT = [
    " 1e3 ",
    ".5",
    "7.",
    "+12",
    "-3",
    "\v8\f",
    "1,000",
    "12%",
    "1d",
    "0x1p3",
    *_MISSING_VALUES,
]
_BALANCES = [
    None,
    math.nan,
    0.0,
    -0.0,
    -12.5,
    1e9,
    *(250.0 * step for step in range(1, 30)),
]

_VALUE_POOLS = {
    "customer_id": _CUSTOMER_IDS,
    "emp_title": _FREE_TEXT,
    "emp_length": ["1 year", "10+ years", "Unknown", None, "n/a"],
    "home_ownership": [
        "RENT",
        "RENT",
        "OWN",
        "rent",
        " RENT",
        "NONE",
        'A "b",\nc',
        None,
        "NULL",
    ],
    "verification_status": ["Verified", "Verified", "Not Verified", ""],
    "annual_inc": [
        *_NUMBER_TEXT,
        "Infinity",
        "-inf",
        *["50000"] * 9,
        *map(str, range(9, 99, 3)),
    ],
    "annual_inc_joint": [None, math.nan],
    "addr_state": [
        "AA",
        "BB",
        "CC",
        "DD",
        "aa",
        "AA\n",
        "Unknown",
        "state",
        None,
        "NA",
    ],
    "avg_cur_bal": _BALANCES,
    "tot_cur_bal": [*_BALANCES, math.inf],
    "loan_id": [
        None,
        None,
        -1,
        0,
        _DOUBLE_PRECISION_LIMIT,
        _DOUBLE_PRECISION_LIMIT + 1,
        _DOUBLE_PRECISION_LIMIT + 2,
        *range(1, 120),
    ],
    "loan_status": [
        *["Current", "Fully Paid"] * 4,
        *("Default", "Charged Off", "Late (16-30 days)", "Late (31-120 days)"),
        *("In Grace Period", "current", "Current ", None, "null"),
    ],
    "loan_amount": [
        None,
        math.nan,
        0.0,
        -0.0,
        -500.0,
        1e7,
        *(1009.0 * n for n in range(1, 12)),
    ],
    "term": [
        " 36 months",
        " 36 months",
        " 60 months",
        "6",
        "-1.5y",
        "٣٦",
        "none",
        None,
        "NA",
    ],
    "int_rate": [*_NUMBER_TEXT, *(f"{0.05 + step / 97:.6f}" for step in range(25))],
    "pymnt_plan": ["True", "false", "TRUE", "False"],
    "purpose": ["car", "car", "house", "Car", "unlisted", "été", None, "n/a"],
    "issue_year": [2019.0, 2021.0, 2022.0, 2022.5, 2023.0, 1900.0, None, math.nan],
    "issue_d": ["17", " -4 ", "+0", "9223372036854775807"],
    "notes": _FREE_TEXT,
    "region": ["North", "North", "South", "north", "Nowhere", "region", None, "<NA>"],
}

_STATES = [
    ("AA", "Coast", "North"),
    ("AA", "Coast", "North"),
    ("BB", None, "North"),
    ("BB", "Lakes", "South"),
    ("CC", "Delta", None),
    ("CC", "n/a", "South"),
    ("CC", "Plains", "South"),
    ("EE", "Isles", "East"),
    ("state", "subregion", "region"),
    (None, "Coast", "North"),
    (None, None, None),
]

_RULES = [
    ("loan_data", "loan_id", NOT_NULL),
    ("loan_data", "loan_id", UNIQUE),
    ("loan_data", "loan_id", BETWEEN, "0.5", str(_DOUBLE_PRECISION_LIMIT + 1)),
    ("loan_data", "loan_id", MATCH, None, None, "1"),
    ("loan_data", "Loan_Id", NOT_NULL),
    ("loan_data", "loan_amount", UNIQUE),
    ("loan_data", "loan_amount", BETWEEN, None, " 5e3 "),
    ("loan_data", "int_rate", BETWEEN, "-inf", "0.2"),
    ("loan_data", "pymnt_plan", BETWEEN, "1", "1"),
    ("loan_data", "pymnt_plan", NOT_NULL),
    ("loan_data", "issue_year", BETWEEN, "soon", "2030"),
    ("loan_data", "notes", UNIQUE),
    ("loan_data", "notes", MATCH, None, None, PLAIN_TEXT_PATTERN),
    ("loan_data", "term", MATCH, None, None, r"[0-9]\s"),
    ("loan_data", "purpose", MATCH, None, None, "(unclosed"),
    ("loan_data", "purpose", "expect_column_values_to_be_listed"),
    ("loan_data", "loan_status", MATCH),
    ("loan_data", "loan_status", BETWEEN),
    ("customers", "addr_state", MATCH, None, None, "^[A-Z]{2}$"),
    ("customers", "annual_inc_joint", BETWEEN, "0", "1"),
    ("customers", "annual_inc_joint", UNIQUE),
    ("customers", "tot_cur_bal", BETWEEN, "0", None),
    ("customers", "emp_title", MATCH, None, None, ""),
    ("loan_count_yearwise", "issue_year", UNIQUE),
    ("retired/*: 100%", "code", NOT_NULL),
]

_CATALOG_JSON = [
    None,
    "[]",
    "not json",
    '{"rule": "x"}',
    "[1, 2]",
    '[{"rule": "x"}, null]',
    '[{"rule": "x"}] and more',
    "[{'rule': 'x'}]",
    f'[{{"rule": "{BETWEEN}", "min": 1, "max": "many"}}, {{}}, {{"min": true, "max": 2.5e3}}]',
    f'[{{"rule": "{NOT_NULL}"}}, {{"rule": "{MATCH}", "regex": "\\\\d", "note": [1]}}]',
]

_MALFORMED_FILES = [
    "",
    "\ufeff",
    "\n\r\n\r",
    "loan_id,notes",
    '"loan_id,notes\n1,a\n',
    '\ufeff"Loan Id", NOTES\xa0,notes,,Term  X\r\n1,a,b\r\n\r\n2,a,b,c,d,e\r\n,\r\n""\r\n \r\n',
    'loan_id,notes\r1,"a\r""b"",c"tail"x\r2,mid"quote\rloan_id,notes\r3,"never""\r4,lost\r',
    'int_rate,pymnt_plan,n,big\n.5,TRUE, 1 ,9223372036854775808\ninf,false,-2,1\n"7","true",+3,""',
    'notes\n"""\n',
]


def _records(rng: random.Random, dataset: str, count: int) -> list[dict]:
    column_names = DATASETS[dataset].schema.names
    return [
        {name: rng.choice(_VALUE_POOLS[name]) for name in column_names}
        for _ in range(count)
    ]


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    return records + rng.choices(records, k=len(records) // 10)


def _generate_arrivals(rng: random.Random) -> list[dict]:
    # The second delivery time does not exist in time zones where DST starts on that day.
    start = datetime(2024, 2, 28, 23, 59, 59, 999999)
    delivery_times = [
        start,
        datetime(2024, 3, 10, 2, 30),
        *(start + timedelta(n) for n in (1, 2, 40)),
    ]
    delays = [
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=-1),
    ]
    delays += [timedelta(seconds=seconds) for seconds in (0, 5, 20, 70, 9_000_000)]
    records = _records(rng, "loan_data", 260)
    for record in records:
        record["loan_id"] = rng.choice([record["loan_id"], 7, rng.randrange(110, 140)])
        record["pymnt_plan"] = rng.choice([record["pymnt_plan"]] * 80 + ["y", None])
        record["delivery_id"] = rng.randrange(40)
        record["arrived_at"] = delivery_times[
            record["delivery_id"] % len(delivery_times)
        ]
        record["as_of"] = rng.choice(
            [None, *(record["arrived_at"] - delay for delay in delays)]
        )
    records = _with_duplicates(rng, records)
    arrival_ids = rng.sample(range(1000), len(records))
    return [
        {**record, "arrival_id": arrival_id}
        for record, arrival_id in zip(records, arrival_ids)
    ]


def _generate_csv_text(rng: random.Random, dataset: str) -> str:
    column_names = DATASETS[dataset].schema.names
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, rng.sample(column_names, len(column_names)))
    writer.writerow(
        {name: rng.choice([name, f" {name.upper()} "]) for name in column_names}
    )
    writer.writerows(_records(rng, dataset, rng.randrange(8)))
    return buffer.getvalue()


def _generate_uploads(rng: random.Random) -> list[dict]:
    files = [
        (dataset, text)
        for text in _MALFORMED_FILES
        for dataset in ("loan_data", "customers")
    ]
    files += [
        (name, _generate_csv_text(rng, name))
        for name in ["customers"] * 30 + ["loan_data"] * 5
    ]
    files.append(("state_with_region", "State,SubRegion,notes\nAA,Coast,x\n"))
    return [
        {
            "file_id": file_id,
            "dataset_name": dataset,
            "file_path": f"in/{rng.choice('Aabcdefghijk')}.csv",
            "arrived_at": datetime(2024, 1, rng.randint(1, 3)),
            "csv_text": text,
        }
        for file_id, (dataset, text) in enumerate(rng.sample(files, len(files)))
    ]


def _generate_exports(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate export files split into blocks at random offsets, plus one orphan block."""
    files = [
        ("loan_data", text)
        for text in (*_MALFORMED_FILES, _generate_csv_text(rng, "loan_data"))
    ]
    files += [("customers", _generate_csv_text(rng, "customers")) for _ in range(3)]
    files += [
        ("loan_count_yearwise", "issue_year,Issue_Year,a.`b`\n7,7,true\n7.0,8,FALSE"),
        (
            "fees",
            f"loan_id,amount\r\n{_DOUBLE_PRECISION_LIMIT + 1},1\n{_DOUBLE_PRECISION_LIMIT},abc\r1,\r\n",
        ),
        ("retired/*: 100%", ""),
        ("heading", "code\n"),
    ]
    blocks = [(len(files), 1, "a\nunlisted\n")]
    for file_id, (_, text) in enumerate(files):
        offsets = sorted(rng.choices(range(len(text) + 1), k=min(len(text) // 2, 40)))
        chunks = [text[start:end] for start, end in pairwise([0, *offsets, len(text)])]
        blocks += [
            (file_id, 3 * i - 5, chunk) for i, chunk in enumerate(chunks) if text
        ]
    manifest = [
        (file_id, name, f"out/{file_id}.csv") for file_id, (name, _) in enumerate(files)
    ]
    return {"export_files": manifest, "export_blocks": rng.sample(blocks, len(blocks))}


def _build_catalog_columns() -> list[tuple]:
    column_names = ["Loan_Id", "gone", *DATASETS["loan_data"].schema.names[:8]]
    columns = [
        (3, name, "FLOAT", True, False, rules_json)
        for name, rules_json in zip(column_names, _CATALOG_JSON)
    ]
    return [
        *columns,
        (3, "issue_d", "VARCHAR", True, False, None),
        (5, "tot_cur_bal", "FLOAT", True, False, None),
        (5, "annual_inc_joint", "INTEGER", False, True, _CATALOG_JSON[-1]),
        (40, "orphan", "TEXT", True, True, "[]"),
    ]


def _build_typed_tables() -> dict[str, pa.Table]:
    year_end_times = [
        datetime(1997, 12, 31, 23, 59, 59, 999998),
        datetime(1997, 12, 31, 23, 59, 59, 999999),
    ]
    new_year_times = [datetime(1998, 1, 1), datetime(1998, 1, 1), None]
    return {
        "lineitem": pa.table(
            {
                "l_orderkey": [
                    _DOUBLE_PRECISION_LIMIT,
                    _DOUBLE_PRECISION_LIMIT + 1,
                    None,
                ],
                "l_linenumber": pa.array([1, 1, 2], pa.int32()),
                "l_quantity": [0.0, -0.0, math.nan],
                "l_tax": [Decimal("0.10"), Decimal("0.20"), None],
                "l_is_late": [True, False, None],
            }
        ),
        "events": pa.table(
            {"ts": [*year_end_times, None], "value": [None, math.nan, 1.0]}
        ),
        "documents": pa.table(
            {"text": ["", "n/a", None, "x" * 99, "x" * 99, "x" * 100]}
        ),
        "embeddings": pa.table(
            {"embedding": [[0.0, 1.0], [-0.0, 1.0], [], [None], None]}
        ),
        "orders": pa.table(
            {
                "o_orderkey": [1, 2, 2, 2, 3],
                "o_totalprice": [1.0, math.nan, 1.0, None, 9.0],
                "o_orderstatus": ["n/a", "", "n/a", None, "O"],
                "o_orderdate": [*year_end_times, *new_year_times],
            }
        ),
    }


def write_edge_case_snapshot(output_dir: Path, seed: int = 0) -> None:
    """Write all tables of the edge-case snapshot to ``output_dir``."""
    rng = random.Random(seed)
    records = {
        "customers": _with_duplicates(rng, _records(rng, "customers", 90)),
        "loan_data": _with_duplicates(rng, _records(rng, "loan_data", 200)),
        "loan_with_region": _with_duplicates(
            rng, _records(rng, "loan_with_region", 100)
        ),
        "loan_arrivals": _generate_arrivals(rng),
        "landing_files": _generate_uploads(rng),
    }
    records["loan_with_region"] += [
        {**loan, "region": region}
        for loan in records["loan_data"][:60]
        for region in ("North", "x")
    ]
    rows = {
        "state_with_region": _STATES,
        "loan_purposes": [
            ("car",),
            ("car",),
            ("house",),
            ("unused",),
            (None,),
            ("",),
            (" ",),
        ],
        "loan_count_yearwise": [
            (2021.0, 5),
            (2021.0, None),
            (2021.0, 3),
            (2030.0, 1),
            (None, 2),
        ],
        "catalog_datasets": [
            (3, "loan_data", "old.csv"),
            (5, "customers", "c"),
            (9, "empty", "e"),
        ],
        "catalog_columns": _build_catalog_columns(),
        "stored_rules": _RULES,
    }
    for name, table in (records | rows | _generate_exports(rng)).items():
        write_table(output_dir, name, create_arrow_table(name, table))
    for name, table in _build_typed_tables().items():
        write_table(output_dir, name, table)
