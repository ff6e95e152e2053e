"""Generate small raw tables with frequent nulls, ties, duplicates, orphan keys and unusual text.

All names, addresses and malformed CSV records are synthetic test data.
"""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from tests.support import make_landing_lines
from tillworks.sources.schemas import RAW_TABLES

CATEGORY_VALUES = [
    "lar",
    "lar ",
    "LAR",
    "brinquedos",
    "",
    "água_3d_x-ray",
    "um_nome_muito_muito_longo",
]
LOCATION_VALUES = ["KV", " kv ", "kv\t", "ç", "", *"ABCDEFGHIJKL"]
PRICE_VALUES = ["0", "0.01", "10.00", "10.00", "10.01", "-35.50", "199.99", "50000.00"]

# The first timestamp falls in a daylight saving time gap in New York.
TIMESTAMP_VALUES = [
    "2024-03-10 02:30:00",
    "2023-12-31 23:59:59",
    "2024-01-01 00:00:00",
    "2023-03-31 23:00:00",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, including landing file lines for each feed."""
    rng = Random(seed)
    tables = {name: _generate_rows(rng, name, 150) for name in (*RAW_TABLES, "run_log")}
    tables["raw_market_category_translation"] = _generate_rows(
        rng, "raw_market_category_translation", 6
    )
    tables["agent_activity_log"] = [
        (
            f"id{n}",
            rng.choice(["monitor", None]),
            f"{rng.choice(TIMESTAMP_VALUES)}.9",
            None,
            "a\n🙂",
            "",
        )
        for n in range(25)
    ]
    lines = make_landing_lines("no_such_feed", "a.csv", "1,2") + make_landing_lines(
        "raw_orders", "empty.csv"
    )
    for feed in RAW_TABLES:
        for name in ("1 a+b%20.csv", "2.csv", "_3=x.csv"):
            lines += make_landing_lines(
                feed,
                name,
                *(_to_csv_line(rng, row) for row in _generate_rows(rng, feed, 4)),
            )
        malformed_lines = [
            'a"b',
            '"open',
            "",
            "🙂" * 600,
            _to_csv_line(rng, _generate_rows(rng, feed, 1)[0]),
        ]
        lines += make_landing_lines(
            feed, "4.csv", *rng.sample(malformed_lines, len(malformed_lines))
        )
    lines_with_gaps = [(3, "s1,001,x,Y"), (7, 's2,,"two\nlines",Y'), (90, "s3,,,")]
    lines += [
        ("raw_market_sellers", "gaps.csv", line_no, text)
        for line_no, text in lines_with_gaps
    ]
    lines += [
        ("raw_market_sellers", "gaps-bad.csv", line_no, text)
        for line_no, text in [*lines_with_gaps, (50, "x")]
    ]
    rng.shuffle(lines)
    return {**tables, "landing_lines": lines}


def _generate_rows(rng: Random, table: str, count: int) -> list[tuple]:
    choice = rng.choice

    def random_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{rng.randrange(cardinality)}"

    def random_timestamp(max_offset_days: int = 0) -> datetime:
        days = rng.randint(-1, max_offset_days) if max_offset_days else 0
        return datetime.fromisoformat(choice(TIMESTAMP_VALUES)) + timedelta(days=days)

    row_factories = {
        "raw_orders": lambda: (
            rng.randrange(120),
            random_key(choice("CCc"), 90),
            random_timestamp(),
            choice(
                [
                    "completed",
                    " Completed ",
                    "cancelled",
                    "pending",
                    "",
                    "lost",
                    "pending\t",
                ]
            ),
            choice(["1.005", "-1.005", "0", "10000.004", "10000.005", "19.99"]),
        ),
        "raw_customers": lambda: (
            random_key("C", 120),
            choice(["Åsa", "", " Li "]),
            choice(["O'Neil", 'van "der", Berg']),
            choice(
                [
                    random_key("M", 60) + "@x.test ",
                    random_key("m", 60) + "@x.test",
                    " ",
                    "None@shop.invalid",
                ]
            ),
            random_timestamp(),
        ),
        "raw_market_orders": lambda: (
            random_key("o", 130),
            random_key("c", 110),
            choice(
                ["delivered", "delivered", " DELIVERED", "canceled", "shipped", "lost"]
            ),
            random_timestamp(choice([0, 90])),
            random_timestamp(2),
            random_timestamp(5),
            random_timestamp(choice([16, 400])),
            random_timestamp(16),
        ),
        "raw_market_customers": lambda: (
            random_key("c", 100),
            random_key("u", 45),
            choice(["00100", "x", "99999"]),
            choice([" São João ", "SÃO JOÃO", 'a, "b"']),
            choice(LOCATION_VALUES),
        ),
        "raw_market_order_items": lambda: (
            random_key("o", 90),
            rng.randint(1, 2),
            random_key("p", 90),
            random_key("s", 20),
            random_timestamp(),
            choice(PRICE_VALUES),
            choice(PRICE_VALUES[:5]),
        ),
        "raw_market_order_payments": lambda: (
            random_key("o", 140),
            rng.randint(1, 2),
            choice(["boleto", " Boleto", "credit_card", "not_defined", "pix"]),
            rng.randrange(4),
            choice(PRICE_VALUES),
        ),
        "raw_market_products": lambda: (
            random_key("p", 80),
            choice(
                [
                    *CATEGORY_VALUES,
                    random_key("cat", 20),
                    random_key("cat", 20),
                    random_key("cat", 20),
                ]
            ),
            *(rng.randrange(3) for _ in range(7)),
        ),
        "raw_market_sellers": lambda: (
            random_key("s", 90),
            random_key("0", 3),
            choice(["A", " a"]),
            choice(LOCATION_VALUES),
        ),
        "raw_market_category_translation": lambda: (
            choice(CATEGORY_VALUES[:4]),
            choice(["home_textiles", "kids' toys"]),
        ),
        "run_log": lambda: (
            random_key("run", 5),
            choice(["market_build", "shop_daily", "Market_Build"]),
            random_timestamp(),
            choice(["success", "success", "SUCCESS", "failed"]),
            rng.randrange(3),
            choice([0, 5_000_000_000]),
            choice(["0.50", "2.49"]),
        ),
    }
    rows = [
        tuple(
            None if rng.random() < 0.08 else value for value in row_factories[table]()
        )
        for _ in range(count)
    ]
    return rows + rng.sample(rows, count // 10)


def _to_csv_line(rng: Random, row: tuple) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
    return buffer.getvalue()
