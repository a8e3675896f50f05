"""Generate a small synthetic warehouse of edge cases that still satisfy the table constraints.

Values are sampled from short lists, so ties and boundary values are common. The raw tables contain
deliberately malformed text, and the data is skewed towards one SKU, one event and one raw key.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from stockflow.schemas import (
    COUNTS,
    DEMAND,
    EVENTS,
    LEDGER,
    SKUS,
    STAR_TABLES,
    SUPPLIER_TERMS,
)
from tests.support import day, write_parquet

ALL_TABLES = (
    *STAR_TABLES,
    *(table.raw for table in STAR_TABLES),
    EVENTS,
    COUNTS,
    SUPPLIER_TERMS,
)

LAST_DAY = 821
CLOSED_DAYS = range(600, 606)

SKU_IDS = [
    *(f"S-{i:02}" for i in range(52)),
    *("", " S-01", "s-02", "É-1", "Ａ", "🔧", 'a,"b"\nc'),
]
UNKNOWN_SKU_IDS = ["s-03", "S-04 ", "\tS-05", "é-1", "NEW-1", "NEW-2"]
EDGE_CASE_NAMES = [
    *(None, "", " ", "plain", ' 3/4", \\"x\\" '),
    *("two\nlines", "a\r\nb\rc", "#1", '""', "\\", "耐熱 🔧"),
]
EDGE_CASE_NUMBERS = [
    *(None, "", " ", "n/a", "-", ".", "12 pcs", "1,250.00"),
    *("NaN", "inf", "1d", "0x1F", "1_0", "\t3", "٣"),
    *("0", "1", "1", " 1 ", "+1", "1.", "-0.4", ".5", "2.9", "-7", "0.005", "-2.675"),
    *("1e2", "25E-1", "2.99999999999999999999", "32768", "2147483648", "1e13", "007"),
]
SUPPLIER_TERMS_ROWS = [("north", 1, 3), ("south", 2, None), ("", 5, 40), ("idle", 1, 2)]
EDGE_CASE_DATES = [
    *(None, "", "pending", "0000-00-00", "2026-02-30", "31.04.2026"),
    *("2026-4-7", " 2026-04-07", "0026-04-07", "31.12.9999"),
]


def build_warehouse(data_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    write_parquet(data_dir, SKUS, _generate_skus(rng))
    write_parquet(data_dir, DEMAND, _generate_demand(rng))
    write_parquet(data_dir, LEDGER, _ledger(rng))
    write_parquet(data_dir, EVENTS, _generate_events(rng))
    write_parquet(data_dir, COUNTS, _generate_stock_counts(rng))
    write_parquet(data_dir, SUPPLIER_TERMS, SUPPLIER_TERMS_ROWS)
    for table in STAR_TABLES:
        lines = (
            _generate_sku_lines(rng)
            if table is SKUS
            else _generate_fact_lines(rng, len(table.columns) - 2)
        )
        line_numbers = rng.sample(range(-50, 10 * len(lines)), len(lines))
        write_parquet(
            data_dir,
            table.raw,
            [(line_number, *line) for line_number, line in zip(line_numbers, lines)],
        )


def build_empty_warehouse(data_dir: Path) -> None:
    for table in ALL_TABLES:
        write_parquet(data_dir, table, [])


def _generate_skus(rng: random.Random) -> list[tuple]:
    return [
        (
            sku_id,
            rng.choice(EDGE_CASE_NAMES),
            rng.choice(["Pump"] * 6 + ["pump", "", None]),
            rng.choice(
                ["serialised"] * 3 + ["non-serialised"] * 3 + ["Serialised", None]
            ),
            rng.choice(["north", "north", "south", "stranger", "", None]),
            rng.choice([None, 0, -1, 0.01, 0.25, 1, 2, 2, 2, 3, 4, 4, 5, 6, 7.5]),
            rng.choice([None, 0, -1, 0.5, 2, 2, 3, 10]),
            rng.choice([None, 0, -3, 1, 1, 2, 4, 4, 7, 9, 30, 400]),
            rng.choice([None, 0, 0.001, 2, 10]),
            rng.choice([None, 0, -2, 0.5]),
            rng.choice([None, 0, 0.3, 1.5]),
            rng.choice([None, 0.2]),
        )
        for sku_id in SKU_IDS
    ]


def _generate_days(rng: random.Random) -> list[int]:
    num_days = rng.choice(
        [1, 2, 27, 28, 29, 119, 120, 121, 148, 149, 239, 240, 241, 330]
    )
    last_day = rng.choice([LAST_DAY] * 4 + [LAST_DAY - 1, LAST_DAY - 100, 500])
    sample_rate = rng.choice([1, 1, 0.9, 0.2])
    day_range = range(last_day - num_days + 1, last_day + 1)
    sampled_days = [
        offset
        for offset in day_range
        if offset in (day_range[0], last_day) or rng.random() < sample_rate
    ]
    return [offset for offset in sampled_days if offset not in CLOSED_DAYS]


def _generate_demand(rng: random.Random) -> list[tuple]:
    rows = []
    for sku_id in SKU_IDS[3:] + UNKNOWN_SKU_IDS[:2]:
        quantities = rng.choice(
            [[0], [4], [0, 1], [0] * 9 + [1], [3, 17], [0, 0, 2, 90], [10**6, 0]]
        )
        is_periodic = rng.random() < 0.5
        for offset in _generate_days(rng):
            units = (
                quantities[offset % len(quantities)]
                if is_periodic
                else rng.choice(quantities)
            )
            rows.append((sku_id, day(offset), units))
    return rng.sample(rows, len(rows))


def _ledger(rng: random.Random) -> list[tuple]:
    quantities = [None, 0, 0, 0.01, 0.02, 0.5, 1, 2.5, 40]
    sparse_values = [0] * 12 + [None, -1, 2.5, 30]
    flags = [0, 0, 0, 1, 1, None, 2]
    monetary_values = [None, 0, 0.25, 0.5, -1.25, 100]
    column_values = [
        *(
            [None, -1, 0, 1, 3],
            quantities + [-1],
            quantities,
            quantities,
            quantities + [-2],
            sparse_values,
            sparse_values,
        ),
        *(
            quantities,
            [None, 0, 0.5, 12],
            quantities + [-1],
            quantities + [-1, 3.5, 80, 80],
            quantities,
        ),
        *(flags, flags, monetary_values, monetary_values, monetary_values),
    ]
    rows = []
    for sku_id in SKU_IDS[:-9] + SKU_IDS[-7:] + UNKNOWN_SKU_IDS[:2]:
        choices = [
            [rng.choice(values)] if rng.random() < 0.2 else values
            for values in column_values
        ]
        rows += [
            (sku_id, day(offset), *map(rng.choice, choices))
            for offset in _generate_days(rng)
        ]
    return rng.sample(rows, len(rows))


def _random_sku_id(rng: random.Random) -> str | None:
    return (
        "S-07"
        if rng.random() < 0.35
        else rng.choice([*SKU_IDS, *UNKNOWN_SKU_IDS, None])
    )


def _generate_events(rng: random.Random) -> list[tuple]:
    rows = []
    for event_id in rng.sample(range(-100, 10_000), 1500):
        event_time = datetime(2026, 3, 29, 2, 30) + timedelta(
            hours=12 * rng.randrange(195)
        )
        received_at = event_time + timedelta(
            hours=rng.choice([0, 0, 0, 1, -36, 24, 7 * 24, 500])
        )
        units = rng.choice([None, 0, -2, 1, 1, 1, 2, 5, 1000])
        account_id = rng.choice([None, 1, 1, rng.randrange(300)])
        sku_id = _random_sku_id(rng)
        requested_at = rng.choice([event_time] * 20 + [None])
        rows.append((event_id, sku_id, requested_at, units, account_id, received_at))
    hot_event = next(row for row in rows if row[1] == "S-07" and row[2] and row[3] == 1)
    rows += rng.choices(rows, k=100) + [hot_event] * 700
    return rng.sample(rows, len(rows))


def _generate_stock_counts(rng: random.Random) -> list[tuple]:
    def random_count_date() -> date | None:
        any_day = day(rng.randrange(400, 830))
        recent_day = day(rng.randrange(790, 821))
        return rng.choice([None, day(LAST_DAY), any_day] + [recent_day] * 5)

    rows = [
        (
            count_id,
            _random_sku_id(rng),
            random_count_date(),
            rng.choice([None, -3, 0, 0.25, 2.9, 3.2, 10.65, 5000]),
            rng.choice(EDGE_CASE_NAMES),
        )
        for count_id in rng.sample(range(5000), 900)
    ]
    return rows + rng.choices(rows, k=80)


def _generate_sku_lines(rng: random.Random) -> list[tuple]:
    return [
        (
            _random_sku_id(rng),
            *rng.choices(EDGE_CASE_NAMES, k=4),
            *rng.choices(EDGE_CASE_NUMBERS, k=7),
        )
        for _ in range(160)
    ]


def _generate_fact_lines(rng: random.Random, num_measures: int) -> list[tuple]:
    def random_date_string() -> str | None:
        date_format = rng.choice(
            ["%Y-%m-%d", "%d.%m.%Y", "%Y-%m-%d 06:45:00", "%Y-%m-%dT23:10:30"]
        )
        valid_date = day(rng.randrange(815, 860)).strftime(date_format)
        return rng.choice([valid_date] * 9 + [rng.choice(EDGE_CASE_DATES)])

    keys = [(_random_sku_id(rng), random_date_string()) for _ in range(1200)] + [
        ("S-07", "2026-04-07")
    ] * 500
    return [(*key, *rng.choices(EDGE_CASE_NUMBERS, k=num_measures)) for key in keys]
