"""Generate a small shop dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted files. Values are sampled from
small pools so that ties, duplicates and nulls occur frequently.
"""

import csv
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import SCHEMAS, to_csv_text, build_weather_body, write_tables

CUSTOMER_UNIQUE_IDS = [
    *(f"u{n}" for n in range(12)),
    "U1",
    "u1 ",
    "",
    "\U0001f600",
    "～",
    None,
]
LOCATIONS = ["QB", "QD", "qb", "QB ", "", "unknown", "são", "são", None]
STATUSES = ["delivered"] * 8 + [
    "shipped",
    "canceled",
    "unavailable",
    "Canceled",
    "",
    None,
]
CATEGORIES = [
    "velas",
    "redes",
    "copos",
    "pc_gamer",
    "VELAS",
    "vazio",
    "unknown",
    "",
    None,
]
SEQUENCE_NUMBERS = [
    "1",
    "1",
    "2",
    "2",
    "3",
    "01",
    " 2 ",
    "+3",
    "0",
    "-1",
    "70000",
    "1.0",
    "1\n",
    "",
    None,
]
AMOUNTS = [
    *("10.00", "10", "25.5", "7.25", "19.995", "-19.995"),
    *(" 3.10 ", "0", "0.004", "99999999.99"),
]
INVALID_AMOUNTS = [
    "99999999.995",
    "12,90",
    "$1",
    "1e3",
    ".5",
    "5.",
    "1.1234567",
    "NaN",
    "  ",
    "",
    None,
]
SCORES = [*SEQUENCE_NUMBERS, "5", "6"]
PAYMENT_TYPES = ["card", "unknown", "", None]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2017-10-15 00:30:00",
        "2018-01-01",
        "2017-12-31T23:59:59",
        " 2016-01-01 00:00:00 ",
    ),
    *(
        "2015-12-31 08:00:00",
        "2019-12-31",
        "2020-01-01",
        "1970-01-01",
        "2099-12-31",
        "2016-02-29",
    ),
    *(
        "2017-02-29",
        "2018-01-01 24:00:00",
        "2018-1-5",
        "2018-01-01 10:00",
        "0000-00-00 00:00:00",
    ),
    *("2018-01-01 10:00:00Z", "\t2018-01-01", "pending", " ", "", None, None, None),
]
COMMENTS = [
    'said "fine", twice',
    "a\r\nb\nc",
    "back\\",
    " NA",
    "NA",
    "none",
    " ",
    "\t",
    "",
    None,
]
MONTHS = ["2017-03", "2017-11", "2017-12", "2018-01", "2018-06"]


def write(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    exports = _generate_export_files(rng)
    return write_tables(
        folder,
        **_generate_staging_tables(rng),
        export_files=exports,
        stored_objects=_build_object_listing(exports),
        weather_files=_generate_weather_rows(rng),
    )


def _generate_staging_tables(rng: Random) -> dict[str, list]:
    choice = rng.choice

    def random_id(prefix: str, max_id: int) -> str | None:
        return choice([*(f"{prefix}{n}" for n in range(max_id + 1)), None])

    def random_timestamp(month: str) -> str | None:
        valid_timestamp = (
            f"{month}-{choice([1, 2, 9, 10, 20]):02d} {choice(['08', '23'])}:00:00"
        )
        return valid_timestamp if rng.random() < 0.75 else choice(EDGE_CASE_TIMESTAMPS)

    def random_amount() -> str | None:
        return choice(AMOUNTS if rng.random() < 0.75 else INVALID_AMOUNTS)

    def add_source_file_and_duplicates(name: str, rows: list[tuple]) -> list[tuple]:
        rows = [(*row, f"{name}_{choice(MONTHS)}.csv") for row in rows + rows[:10]]
        return [*rows, *rows[5:15], (*rows[20][:-1], f"{name}_2018-13.csv")]

    orders = [
        (
            random_id("o", 70),
            random_id("c", 40),
            choice(STATUSES),
            *(random_timestamp(month) for _ in range(5)),
        )
        for month in rng.choices(MONTHS, k=150)
    ]
    items = [
        (
            random_id("o", 75),
            choice(SEQUENCE_NUMBERS),
            random_id("p", 24),
            random_id("s", 11),
            random_amount(),
            random_amount(),
        )
        for _ in range(450)
    ]
    payments = [
        (
            random_id("o", 75),
            choice(SEQUENCE_NUMBERS),
            choice(PAYMENT_TYPES),
            choice(SEQUENCE_NUMBERS),
            random_amount(),
        )
        for _ in range(200)
    ]
    reviews = [
        (
            random_id("r", 50),
            random_id("o", 75),
            choice(SCORES),
            random_timestamp("2018-01"),
            choice(COMMENTS),
        )
        for _ in range(90)
    ]
    translations = [
        *(
            ("velas", "candles"),
            ("velas", "candles"),
            ("redes", "nets"),
            ("redes", "hammocks"),
        ),
        *(
            ("copos", "candles"),
            ("vazio", ""),
            ("pc_gamer", None),
            (None, "lost"),
            ("", "blank"),
        ),
    ]
    return {
        "raw_orders": add_source_file_and_duplicates("orders", orders),
        "raw_order_items": add_source_file_and_duplicates("order_items", items),
        "raw_order_payments": add_source_file_and_duplicates(
            "order_payments", payments
        ),
        "raw_order_reviews": add_source_file_and_duplicates("order_reviews", reviews),
        "raw_customers": [
            (
                f"c{n}",
                choice(CUSTOMER_UNIQUE_IDS),
                choice(LOCATIONS),
                choice(LOCATIONS),
                "c",
            )
            for n in range(40)
        ],
        "raw_products": [
            (f"p{n}", choice(CATEGORIES), random_amount(), "p") for n in range(24)
        ],
        "raw_sellers": [
            (f"s{n}", choice(LOCATIONS), choice(LOCATIONS), "s")
            for n in [*range(11), 99]
        ],
        "raw_category_translation": [(*names, "t") for names in translations],
    }


def _generate_export_files(rng: Random) -> list[tuple[str, str]]:
    files = [
        ("a/notes.txt", "not,a\ncsv,file\n"),
        ("a/empty.csv", ""),
        ("c/sellers.csv", ""),
        ("c/shop_orders.csv", "order_id,note"),
        ("c/shop_shop_odd name_dataset.csv", '\n\r\na.b,`c`\n\n""\n \n,\n"",NA\r\n1'),
    ]
    for folder, pattern in (("a", "shop_{}_dataset.csv"), ("b", "{}.csv")):
        for table, rows in _generate_staging_tables(rng).items():
            columns = list(enumerate(SCHEMAS[table].names[:-1]))
            rng.shuffle(columns)
            records = [[row[n] for n, _ in columns] for row in rows]
            text = to_csv_text(
                [name for _, name in columns],
                [*records, [], records[0][:1]],
                quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
                lineterminator=rng.choice(["\n", "\r\n"]),
            )
            name = pattern.format(table.removeprefix("raw_"))
            files.append(
                (f"{folder}/{name}", rng.choice(["", "\N{BYTE ORDER MARK}"]) + text)
            )
    return files


def _build_object_listing(exports: list[tuple[str, str]]) -> list[tuple]:
    sizes = {
        "raw/shop/orders/b/orders.csv": len(dict(exports)["b/orders.csv"].encode()),
        "raw/shop/sellers/b/sellers.csv": 1,
        "raw/shop/empty/a/empty.csv": 0,
        "raw/shop/Orders/b/orders.csv": 7,
    }
    return [(key, size, datetime(2018, 1, 1)) for key, size in sizes.items()]


def _generate_weather_rows(rng: Random) -> list[tuple]:
    start, files = datetime(2017, 10, 13), []
    for _ in range(30):
        first_hour = rng.choice([0, 0, 24, 48, 7, 200])
        hours = [
            *range(first_hour, first_hour + rng.choice([3, 48, 60])),
            first_hour + 0.5,
            first_hour,
        ]
        body = build_weather_body(
            [f"{start + timedelta(hours=hour):%Y-%m-%dT%H:%M}" for hour in hours],
            rng.choices([None, -1.5, 7, 20.25], k=len(hours)),
            precipitation=rng.choices([None, 0, 0, 0, 0.3], k=len(hours)),
        )
        site = rng.choice(["bay", "bay1", "hill"])
        day = rng.randint(12, 15)
        files.append(
            (f"weather_{site}_201710{day}T000000Z.json", rng.randint(0, 3), body)
        )

    times = ["2017-10-13T00:00"]
    valid_body = build_weather_body(times)
    malformed_bodies = [
        *(
            valid_body[:-1],
            valid_body[:40],
            valid_body + "}",
            valid_body + valid_body,
            f"[{valid_body}]",
        ),
        valid_body.replace('"', "'"),
        *("", "null", "{}", '{"error": true}', build_weather_body(times, hourly=[1])),
        *(
            build_weather_body(times, latitude=value)
            for value in ("1.5", "NaN", None, True)
        ),
        *(
            build_weather_body(times, values)
            for values in (["7"], [[1]], [True], 5, [], [1, 2])
        ),
        *(
            build_weather_body([time])
            for time in (None, 7, "", "2017-02-29T00:00", "2017-10-13T24:00")
        ),
        *(
            build_weather_body([f"2017-10-13{time}"])
            for time in (" 00:00", "T00:00:00", "")
        ),
        *(build_weather_body([]), build_weather_body(times, precipitation=None)),
    ]
    files += [
        ("weather_hill_20171016T000000Z.json", n, body)
        for n, body in enumerate(malformed_bodies)
    ]
    files.append((files[0][0], 99, malformed_bodies[0]))
    invalid_names = [
        "Bay_20171013T000000Z.json",
        "bay_20171332T000000Z.json",
        "bay_20181013T000000Z.txt",
    ]
    files += [(f"weather_{name}", 0, valid_body) for name in invalid_names]
    bodies = {(name, start + timedelta(hours=n)): body for name, n, body in files}
    rows = [(*file_key, body) for file_key, body in bodies.items()]
    return rows + rows[::7]
