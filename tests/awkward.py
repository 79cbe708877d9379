"""Small input tables with skewed keys, in which nearly every row is an edge case.

All names, malformed files and malformed API pages are synthetic test data.
"""

import csv
import io
import itertools
import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from licentia.model import LICENSE_COLUMNS, LICENSE_TYPES, OWNER_COLUMNS
from tests.support import write_tables

ACCOUNT_NUMBERS = ["417"] * 12 + [
    None,
    "",
    "  ",
    "7",
    "007",
    " 7 ",
    "+7",
    "\t7",
    "7 ",
    "0",
    "-0",
    "A1",
    "a1",
]
ACCOUNT_NUMBERS += [str(number) for number in range(20, 36)]
COMPANIES = [
    None,
    "",
    " ",
    "ACME LLC",
    "Acme, llc",
    " ACME LLC",
    'THE "B" CO',
    "C\\D INC",
]
COMPANIES += ["ÉTOILE 小店 🍜", "E\nF", "G CO"]
FIRST_NAMES = [None, "", "ANN", " ann ", "ANNA", "JOSÉ", "JOSE", "MARY ANN", "NAN"]
LAST_NAMES = [None, " ", "VO", "VOX", "O'VAX-LUND", "O'VAX-LUNT", "ØST", "OST", "VO\t"]
INTEGERS = [
    None,
    "",
    "1",
    "1",
    "2",
    "3",
    " 02 ",
    "+3",
    "-4",
    "0",
    "7.0",
    "1e3",
    "n/a",
    "2147483648",
    "\t5\n",
]
EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "1/5/2020",
    "02/30/2020",
    "2020-01-05",
    "01/01/1900",
    "12/31/9999",
    "02/29/2020",
]
EDGE_CASE_COORDINATES = [
    (None, None),
    ("0", "-0.0"),
    ("NaN", "1"),
    ("38.2", None),
    ("-101.4", "38.2"),
    ("38,2", "1.5d"),
]
EXPORT_DAYS = [date(2026, 7, day) for day in (1, 2, 4, 5, 6)]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    random = Random(seed)
    return write_tables(
        output_dir,
        license_export=with_duplicates(
            random, [license_row(random) for _ in range(400)] + [{}]
        ),
        owner_export=with_duplicates(
            random, [owner_row(random) for _ in range(45)] + [{}]
        ),
        license_snapshots=make_snapshots(random, license_row, EXPORT_DAYS)
        + [{"export_date": date(2026, 7, 3)}],
        owner_snapshots=make_snapshots(
            random, owner_row, [*EXPORT_DAYS[1:], date(2026, 7, 9)]
        ),
        license_updates=with_duplicates(
            random, [update(random, index) for index in range(250)]
        ),
        export_files=export_files(random),
        api_pages=api_pages(random),
    )


def with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 5)
    return random.sample(rows, len(rows))


def license_row(random: Random) -> dict:
    def random_date() -> str | None:
        if random.random() < 0.2:
            return random.choice(EDGE_CASE_DATES)
        max_offset_days = random.choice([4, 100, 500, 3000])
        return f"{date(2026, 7, 1) + timedelta(random.randint(-max_offset_days, min(max_offset_days, 100))):%m/%d/%Y}"

    valid_coordinates = (
        f"38.{random.randrange(2000, 2120, 10)}",
        f"-101.{random.randrange(4000, 4120, 10)}",
    )
    latitude, longitude = (
        random.choice(EDGE_CASE_COORDINATES)
        if random.random() < 0.2
        else valid_coordinates
    )
    return {
        name: random_date() if data_type == "date" else random.choice(INTEGERS)
        for name, data_type in LICENSE_TYPES.items()
    } | {
        "license_id": (
            random.choice(INTEGERS)
            if random.random() < 0.3
            else str(random.randrange(150))
        ),
        "account_number": random.choice(ACCOUNT_NUMBERS),
        "legal_name": random.choice(COMPANIES),
        "doing_business_as_name": random.choice(COMPANIES),
        "address": random.choice([None, "", "1 MAIN ST", "2 MAIN ST, UNIT 4"]),
        "license_description": random.choice(
            [None, " ", "Food", "Food ", "FOOD", "Taproom"]
        ),
        "license_number": random.choice([None, "", "L1", "L1", "L2", "l2"]),
        "application_type": random.choice([None, "", "NEW", "RENEW"]),
        "license_status": random.choice(
            [None, "", "ISSUED", "ISSUED", "issued ", "REVOKED", "Revoked"]
        ),
        "latitude": latitude,
        "longitude": longitude,
    }


def owner_row(random: Random) -> dict:
    person = {
        "owner_first_name": random.choice(FIRST_NAMES),
        "owner_middle_initial": random.choice([None, None, None, " ", "q"]),
        "owner_last_name": random.choice(LAST_NAMES),
    }
    return {
        "account_number": random.choice(ACCOUNT_NUMBERS),
        "legal_name": random.choice(COMPANIES),
        "title": random.choice([None, "MEMBER", "member"]),
    } | (
        person
        if random.random() < 0.75
        else {"legal_entity_owner": random.choice(COMPANIES)}
    )


def make_snapshots(random: Random, make_row, export_dates: list[date]) -> list[dict]:
    row_pool = [make_row(random) for _ in range(60)]
    return with_duplicates(
        random,
        [
            row | {"export_date": day}
            for day in export_dates
            for row in row_pool
            if random.random() < 0.65
        ],
    )


def update(random: Random, index: int) -> dict:
    updated_at = datetime(2026, 7, random.randint(1, 4)) + timedelta(
        minutes=random.choice([0, 0, 30, 59, 60, 200])
    )
    is_deleted = random.random() < 0.15
    row = {} if is_deleted else license_row(random)
    return row | {
        "license_id": random.choice(INTEGERS + [str(random.randrange(140, 170))] * 8),
        "update_id": index * 40_000,
        "updated_at": updated_at,
        "published_at": updated_at + timedelta(hours=random.choice([0, 1, 2, 100])),
        "is_deleted": is_deleted,
    }


def to_csv_text(
    headers: list[str], rows: list[list], line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([headers, *rows])
    return buffer.getvalue()


def export_files(random: Random) -> list[dict]:
    content_suffixes = [
        "",
        "",
        "",
        "\n\n",
        "   \n",
        "1,short\n",
        "," * 40,
        '1,"never closed\nat all',
    ]
    files = []
    for file_id in range(60):
        dataset, columns, make_row = random.choice(
            [
                ("licenses", LICENSE_COLUMNS, license_row),
                ("owners", OWNER_COLUMNS, owner_row),
            ]
        )
        file_columns = random.sample(columns, len(columns) - random.choice([0, 0, 2]))
        file_columns += random.choice([[], [], ["title"], ["zip,_code"]])
        headers = [
            random.choice(["{}", "{}", " {}\t", " {}"]).format(
                name.replace("_", " ").title()
            )
            for name in file_columns
        ]
        rows = [
            [row.get(name) for name in file_columns]
            for row in with_duplicates(random, [make_row(random) for _ in range(6)])
        ]
        content = to_csv_text(
            headers, rows[: random.choice([0, 7, 7, 7])], random.choice(["\n", "\r\n"])
        )
        files.append(
            {
                "file_id": file_id,
                "dataset": "permits" if file_id == 0 else dataset,
                "export_date": random.choice(EXPORT_DAYS),
                "file_name": random.choice(["a.csv"] * 7 + ["a.csv.part"]),
                "landed_at": datetime(2026, 7, random.randint(1, 9)),
                "content": random.choice(["", "\n"])
                + ("" if file_id < 4 else content + random.choice(content_suffixes)),
            }
        )
    return files


def api_pages(random: Random) -> list[dict]:
    """Generate API pages. Each pull lists (offset, response) pairs; a response is a record count or (status, body)."""
    pulls = [
        [(0, 1000), (1000, 3), (2000, 5)],
        [(0, 1000), (1000, 0)],
        [(0, 1000), (2000, 4)],
        [(0, 1000), (1000, (503, "[]")), (1000, 2)],
        [(0, 6), (0, (500, None)), (500, 2), (-1000, 2)],
        [(1000, 2)],
        [(0, (None, None))],
        *(
            [(0, (200, body))]
            for body in (
                None,
                "",
                "{}",
                "[1]",
                "[null]",
                '[{"title":"x"}',
                "[{}] x",
                " [ {} ] ",
            )
        ),
    ]
    pages, response_ids = [], itertools.count()
    for endpoint, make_row in (("owners", owner_row), ("licenses", license_row)):
        row_pool = [make_row(random) for _ in range(40)]
        row_pool += [
            row
            | {"date_issued": "2024-02-29T23:00:00.000", "location": {"latitude": "1"}}
            for row in row_pool[:9]
        ]
        for pull_id, responses in enumerate(pulls):
            for offset, response in responses:
                if isinstance(response, int):
                    sampled_rows = random.choices(row_pool, k=response)
                    records = [
                        dict(random.sample(list(row.items()), len(row)))
                        for row in sampled_rows
                    ]
                    response = (
                        200,
                        json.dumps(records, ensure_ascii=random.random() < 0.5),
                    )
                page = {
                    "response_id": next(response_ids),
                    "pull_id": pull_id,
                    "endpoint": endpoint,
                    "page_offset": offset,
                }
                pages.append(
                    page
                    | {
                        "fetched_at": datetime(2026, 7, 1),
                        "http_status": response[0],
                        "body": response[1],
                    }
                )
    return pages
