"""Small edge-case tables with many nulls, duplicates, ties, conflicts and gaps.

All values, including the deliberately corrupted ones, are synthetic test data.
"""

from datetime import datetime, timedelta
from random import Random

from deedflow.schemas import DELIVERY_SCHEMA, SALE_FIELDS
from tests.made_up import csv_line, sale

_IDS = (
    [f"{{ID-{number}}}" for number in range(150)]
    + [None] * 6
    + ["{id-1}", " {ID-1}", ""]
)
_STORED_PATHS = ["annual/2020/pp-2020.csv", "annual/2021/pp-2021.csv", "a b/100%.csv"]
_HOUSE_EMOJI = "\U0001f3e0"

# Each field maps to (valid values, unusual or invalid values).
_FIELD_VALUES = {
    "price": (
        ["100", "500", "20", "2501", "100000", "100001", "250000"],
        [
            " 12 ",
            "12.5",
            "-12.5",
            "0.4",
            "0",
            "1e3",
            "+7",
            "1,000",
            "\t9",
            "9" * 41,
            "9" * 15,
        ],
    ),
    "date_of_transfer": (
        ["2023-12-31 00:00", "2024-02-29 00:00", "2024-12-30", "2025-02-28 00:00"]
        + ["2025-03-01T23:59:59.5", "2026-01-15 00:00", "2026-03-08 02:30"],
        [
            "2025",
            "2025-02-30",
            "30/01/2025",
            "2025-01-31 junk",
            "2025-01-31 24:00",
            "2027-01-01",
        ]
        + [" 2027-01-02 ", "2225-06-01", "1995-01-01"],
    ),
    "postcode": (
        ["AB1 2CD", "AB1 2CD", "EF3 4GH", "X"],
        [" ab1 2cd ", "AB12CD", "X-1", "é1"],
    ),
    "property_type": (list("DDSTFO"), [" d", "X", " "]),
    "old_new": (list("YN"), ["y ", "U"]),
    "duration": (list("FL"), ["l", "U"]),
    "paon": (
        ["1", "1-2", "2", "MILL"],
        ["Mill", "1.", 'THE "OLD", 2\\', "TŶ", _HOUSE_EMOJI, "\uff21"],
    ),
    "saon": ([None, None, "3", "2-3"], ["FLAT 1", "Flat1", "null"]),
    "street": (
        ["HIGH STREET", "HIGH STREET", "MILL LANE"],
        [
            "HIHG STREET",
            "high street",
            "HIGH STREÉT",
            f"HIGH STRE{_HOUSE_EMOJI}T",
            "MIL LAN",
            "A",
            "AB",
        ],
    ),
    "locality": ([None, "WEIR"], ["weir"]),
    "town_city": (["ALTON", "ALTON", "BRAY"], ["Alton", " ALTON "]),
    "district": (["EAST", "WEST"], ["East", "NORTH"]),
    "county": (["SHIRE", "VALE"], ["Shire"]),
    "ppd_category_type": (list("AAB"), ["b", "Z"]),
    "record_status": (list("AAAC"), ["D", "c", " A", "X"]),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, keyed by name, with rows in random order."""
    rng = Random(seed)
    raw = _generate_raw_rows(rng)
    deliveries, lines = _generate_deliveries(rng, raw)
    audit_ids = rng.sample(range(-70_000, 400_000), 130)
    tables = {
        "price_paid_raw": raw,
        "annual_rows": _generate_annual_rows(rng, raw),
        "monthly_changes": _generate_monthly_changes(rng, raw),
        "file_deliveries": deliveries,
        "delivery_lines": lines,
        "file_audit": [
            _generate_audit_row(rng, audit_id) for audit_id in audit_ids[:120]
        ],
        "audit_updates": _generate_audit_updates(rng, audit_ids[40:]),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_sale(rng: Random, key: str | None, **overrides: object) -> dict:
    fields = {
        name: rng.choice(valid if rng.random() < 0.8 else [*edge_cases, None, " ", ""])
        for name, (valid, edge_cases) in _FIELD_VALUES.items()
    }
    return sale(key, **(fields | overrides))


def _generate_raw_rows(rng: Random) -> list[dict]:
    rows = [
        _generate_sale(
            rng,
            rng.choice(_IDS[:60] + _IDS[150:] + _IDS[:1] * 30),
            _source_file=rng.choice(_STORED_PATHS),
            _loaded_at=datetime(2025, 1, rng.randint(1, 2)),
        )
        for _ in range(500)
    ]
    multi_unit_sales = [
        sale(key, saon=saon) for key in _IDS[:2] for saon in (None, "1", "2")
    ]
    unique_id_rows = [_generate_sale(rng, key) for key in _IDS[60:80]]
    return rows + multi_unit_sales + rng.choices(rows, k=20) + unique_id_rows


def _generate_change_file(
    rng: Random, raw: list[dict], num_conflicts: int
) -> list[dict]:
    rows = [
        _generate_sale(
            rng, key, record_status=rng.choice([*"AAAACCDD", "c", " D", None])
        )
        for key in rng.sample(_IDS, 60)
    ]
    used_ids = [row["transaction_id"] for row in rows]
    rows += [row for row in rng.sample(rows, 15) if row["record_status"] != "C"]
    rows += [
        _generate_sale(rng, key, record_status="A") for key in rng.sample(used_ids, 8)
    ]
    rows += [
        row | {"record_status": "C"}
        for row in raw[-6:]
        if row["transaction_id"] not in used_ids
    ]
    for key in rng.sample(_IDS[70:], num_conflicts):
        rows += [
            _generate_sale(rng, key, record_status=status)
            for status in ("C", rng.choice("CD"))
        ]
    return rows


def _generate_monthly_changes(rng: Random, raw: list[dict]) -> list[dict]:
    changes = []
    for month, days in enumerate((0, 0, 30, 66, 90, 91, 120, 156, 300), start=1):
        lineage = {
            "_source_file": f"monthly/archive/2026/2026{month:02d}28_changes.csv",
            "_loaded_at": datetime(2026, 1, 1, 2, 30) + timedelta(days),
        }
        changes += [
            row | lineage for row in _generate_change_file(rng, raw, rng.randint(0, 1))
        ]
    return changes


def _generate_annual_rows(rng: Random, raw: list[dict]) -> list[dict]:
    rows = []
    for path in (
        "annual/2024/pp-2024.csv",
        "annual/2025/pp-2025.csv",
        "annual/2026/pp-2023.csv",
    ):
        sales = rng.sample(raw[-40:], 25) + [
            _generate_sale(rng, rng.choice(_IDS)) for _ in range(60)
        ]
        rows += [row | {"_source_file": path} for row in sales]
    return rows


def _generate_deliveries(rng: Random, raw: list[dict]) -> tuple[list[dict], list[dict]]:
    csv_a, csv_b, conflict_csv = (
        list(map(csv_line, _generate_change_file(rng, raw, num_conflicts)))
        for num_conflicts in (0, 0, 25)
    )
    header = ",".join(SALE_FIELDS)
    unquoted = ",".join(
        ["#1", "NULL", '"NULL"', "null", " a ", '""""', "\\", *[""] * 9]
    )
    files = [
        ("ANNUAL", 2020, csv_a),
        ("ANNUAL", 2019, [header, *csv_b, unquoted, header]),
        ("MONTHLY", None, csv_a),
        ("MONTHLY", None, csv_a),
        ("MONTHLY", None, csv_b),
        ("MONTHLY", None, csv_a),
        ("ANNUAL", 2018, ["", *csv_a]),
        ("ANNUAL", 2018, csv_a),
        ("MONTHLY", None, conflict_csv),
        ("MONTHLY", None, []),
        (
            "MONTHLY",
            2019,
            [
                *csv_b[:5],
                csv_b[5][:-1],
                "",
                csv_b[6] + ",",
                'a"b' + "," * 15,
                *csv_b[7:],
            ],
        ),
        ("ANNUAL", 2017, conflict_csv),
        ("ANNUAL", 2016, []),
        ("ANNUAL", None, csv_b[:1]),
        ("WEEKLY", None, csv_b[:2]),
        ("unlisted", None, csv_a[:3]),
    ]
    deliveries, lines, line_id = [], [], -100_000
    for i, (file_type, year, content) in enumerate(files):
        delivery_id = i if i < 8 else 5_000_000_100 - i
        fetched_at = datetime(2026, 3, 1 + i // 7, 23, i // 2)
        delivery = (delivery_id, file_type, year, fetched_at)
        deliveries.append(dict(zip(DELIVERY_SCHEMA.names, delivery)))
        for text in content:
            line_id += rng.choice([1, 1, 2, 40_000])
            lines.append(
                {"line_id": line_id, "delivery_id": delivery_id, "line_text": text}
            )
    return deliveries[:-1], lines


def _generate_timestamp(rng: Random) -> datetime:
    offset = timedelta(
        minutes=30 * rng.randint(0, 9), microseconds=rng.choice([0, 0, 250])
    )
    return datetime(2025, 3, 9) + offset


def _generate_audit_row(rng: Random, audit_id: int) -> dict:
    sources = [
        "LAND_REGISTRY",
        "LAND_REGISTRY",
        "land_registry",
        f"OFFICE_{audit_id % 9}",
    ]
    return {
        "audit_id": audit_id,
        "source_name": rng.choice(sources),
        "file_name": "made-up.csv",
        "file_type": rng.choice(["MONTHLY", "MONTHLY", "ANNUAL", "monthly"]),
        "file_checksum": rng.choice(["aa", "aa", "AA", "bb", None, f"{audit_id:x}"]),
        "s3_path": rng.choice([*_STORED_PATHS[:2], f"other/{audit_id}.csv"]),
        "status": rng.choice(
            ["LOADED", "LOADED", "LANDED", "STAGED", "FAILED", "loaded"]
        ),
        "row_count": rng.choice([None, 0, 7]),
        "error_message": rng.choice([None, None, "", "two\nlines"]),
        "started_ts": _generate_timestamp(rng),
        "completed_ts": rng.choice([None, _generate_timestamp(rng)]),
        "updated_ts": _generate_timestamp(rng),
    }


def _generate_audit_updates(rng: Random, audit_ids: list[int]) -> list[dict]:
    updates = [
        {
            "update_id": update_id,
            "audit_id": rng.choice(audit_ids + audit_ids[:1] * 45),
            "status": rng.choice(["STAGED", "LOADED", "FAILED", "failed"]),
            "row_count": rng.choice([None, None, update_id]),
            "error_message": rng.choice([None, None, f"error {update_id}"]),
            "updated_ts": _generate_timestamp(rng),
        }
        for update_id in range(-5, 250)
    ]
    return updates + rng.choices(updates, k=30)
