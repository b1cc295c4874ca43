"""Small input tables with dirty data and key skew: one part accounts for a third of the rows.

All data is synthetic, including the deliberately malformed dates and strings.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.building import (
    Row,
    Tier,
    make_click,
    make_price_tiers,
    make_price_request,
    make_quote,
)

START = datetime(2023, 12, 10)
DAYS = 200

PARTS = ["HOT-1"] * 7 + [
    "AB-1",
    "ab-1",
    " AB-1 ",
    "CD-2",
    "EF-µ3",
    "GH-4",
    "IJ-5",
    "KL-6",
]
PARTS += ["MN-7", "OP-8", "", None]
MANUFACTURERS = ["Acme"] * 6 + ["ACME", 'Borg, "B" Inc.', "Émile\nFrères", "", None]
DISTRIBUTORS = ["Alpha", "Beta", "Gamma|x", " Delta ", "Ｅpsilon", "𝒵eta"] * 3 + [
    "",
    None,
]
STOCK_INDICATORS = ["AMERICAS", "Asia and Americas", "in stock", None] * 3 + [
    "Europe",
    "asia",
]
ATTRIBUTES = [
    None,
    None,
    "",
    "null",
    "NULL",
    " ",
    "Reel",
    'Cut, "Tape"',
    "a\\b",
    "x\r\ny",
]
BAD_DATES = [None, "", "null", "05/06/2024", "2024-02-30", "2024-5-1", "2024-05-01 "]
BAD_DATES += ["2024-05-01\n", "2024-05-01T10", "0000-01-01", "2025-01-03"]
PRICE_MULTIPLIERS = [1] * 9 + [1.25, 20, 1000, 0.01]
EDGE_CASE_QUANTITIES = [None, 0, -5, 1, 10, 2**63 - 1]
EDGE_CASE_PRICES = [None, 0.0, -1.0, 99999.99, math.nan, math.inf, -math.inf]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Row]]:
    """Generate rows for all input tables, keyed by table name."""
    random = Random(seed)
    quotes = _quotes(random)
    return {
        "raw_quotes": _add_duplicates(random, quotes),
        "click_log": _add_duplicates(random, _generate_clicks(random)),
        "price_requests": _generate_price_requests(random),
        "scrape_responses": _add_duplicates(random, _build_responses(quotes[:20])),
        "distributors": [
            {"distributor": "Alpha", "sales_channel": "authorized"},
            {"distributor": "Beta", "sales_channel": "independent"},
            {"distributor": "𝒵eta"},
            {"distributor": "Never seen", "sales_channel": "authorized"},
        ],
    }


def generate_edge_case_tiers(random: Random, base_price: float = 1.0) -> list[Tier]:
    """Generate decreasing price tiers, adding one or two anomalies about a third of the time."""
    breaks = sorted(random.sample([1, 1, 5, 10, 100, 250, 1000], random.randint(1, 5)))
    tiers: list[Tier] = [
        (quantity, round(base_price * quantity**-0.1, 3))
        for quantity in dict.fromkeys(breaks)
    ]
    for _ in range(random.choice([0, 0, 0, 0, 1, 2])):
        anomalies = [
            None,
            (random.choice(EDGE_CASE_QUANTITIES), base_price),
            (random.choice(breaks), random.choice(EDGE_CASE_PRICES)),
            (random.choice(breaks), base_price * 1.5),
        ]
        tiers.insert(random.randint(0, len(tiers)), random.choice(anomalies))
    return tiers


def _quotes(random: Random) -> list[Row]:
    rows = []
    for _ in range(110):
        part_no = random.choice(PARTS)
        offer = {
            "part_no": part_no,
            "quoted_part_no": random.choice(
                [part_no] * 12 + [f"{part_no}-TR", *PARTS[-6:]]
            ),
            "manufacturer": random.choice(MANUFACTURERS),
            "distributor": random.choice(DISTRIBUTORS),
            "stock_indicator": random.choice(STOCK_INDICATORS),
            "package_type": random.choice(ATTRIBUTES),
            "date_code": random.choice(ATTRIBUTES),
            "min_quantity": random.choice([1, 1, 1, None, 0, -1, 7, 100]),
            "package_multiple": random.choice([1, 1, 1, None, 0, -1, 3, 50]),
        }
        base_price = random.choice([0.5, 1.0, 1.0, 2.0])
        last_day = DAYS - 40 if part_no in ("MN-7", "OP-8") else DAYS
        tiers = generate_edge_case_tiers(random, base_price)
        for day in sorted(
            random.choices(range(last_day), k=random.choice([2, 12, 16, 45]))
        ):
            if random.random() < 0.5:
                tiers = generate_edge_case_tiers(
                    random, base_price * random.choice(PRICE_MULTIPLIERS)
                )
            rows.append(
                {
                    **offer,
                    **_generate_scrape_fields(
                        random, START + timedelta(days=day), tiers
                    ),
                }
            )
    random.shuffle(rows)
    return [make_quote(index - 50, **row) for index, row in enumerate(rows)]


def _generate_scrape_fields(random: Random, day: datetime, tiers: list[Tier]) -> Row:
    return {
        "loaded_at": day + timedelta(hours=random.choice([3, 3, 3, 9, 47, 48, 600])),
        "quote_date": (
            f"{day:%Y-%m-%d}" if random.random() < 0.96 else random.choice(BAD_DATES)
        ),
        "stock": random.choice(
            [8, 60, 100, 999, 1000, 20000] * 3 + [0, 0, -1, None, 9999999999]
        ),
        "buy_url": random.choice(["https://shop.example"] * 18 + ["", None]),
        "tiers": random.choice(
            [make_price_tiers(*tiers)] * 40
            + [None, [], [None], make_price_tiers((1, None))]
        ),
    }


def _generate_clicks(random: Random) -> list[Row]:
    rows = []
    for log_id in range(700):
        day = random.choice([*range(25, 50), *range(113, DAYS)])
        clicked_at = START + timedelta(days=day, hours=random.choice([0, 7, 23]))
        overrides = {
            "clicked_at": clicked_at,
            "loaded_at": clicked_at
            + timedelta(hours=random.choice([-2, 1, 1, 1, 1, 72, 73, 400])),
            "website": random.choice(["site_a"] * 8 + ["site_b", "Site_A", None]),
            "part_no": random.choice([*PARTS, *[f"ZZ-{random.randrange(60)}"] * 8]),
            "manufacturer": random.choice(MANUFACTURERS),
            "part_class": random.choice(["Passives", "Passives", "Actives", "", None]),
            "part_category": random.choice(
                ["Other", "Other", "Diodes", "Unspecified", None]
            ),
            "n_clicks": random.choice([1, 1, 2, 3, 0, -1, None, 500]),
        }
        rows.append(make_click(log_id, **overrides))
    return rows


def _generate_price_requests(random: Random) -> list[Row]:
    quantities = [
        1,
        2,
        7,
        8,
        9,
        10,
        99,
        100,
        101,
        1000,
        1500,
        25000,
        2**62,
        2**63 - 1,
        0,
        -1,
        None,
    ]
    return [
        make_price_request(
            request_id,
            random.choice(quantities) if request_id % 2 else random.randrange(1, 1200),
            list_id=random.randrange(25),
            requested_at=START + timedelta(days=random.randrange(DAYS + 10), hours=23),
            part_no=random.choice([*PARTS, "HOT-1", "hot-1 ", "unknown"]),
            manufacturer=random.choice([*MANUFACTURERS, *[None] * 8]),
        )
        for request_id in range(600)
    ]


def _build_responses(quotes: list[Row]) -> list[Row]:
    offers = [
        {"stock": row["stock"], "manufacturer": row["manufacturer"]} for row in quotes
    ]
    bodies = [
        json.dumps({"part_no": "AB-1", "offers": offers[:size]}) for size in (0, 1, 20)
    ]
    return [
        {"response_id": response_id, "loaded_at": START, "body": body}
        for response_id, body in enumerate([*bodies, None, "", "[]", "<html>"])
    ]


def _add_duplicates(random: Random, rows: list[Row]) -> list[Row]:
    return rows + random.sample(rows, len(rows) // 20) + rows[:1] * 30
