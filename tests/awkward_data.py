"""A small test dataset full of edge cases and malformed input. All names, pages and payloads are synthetic.

The data is skewed: one genre, developer, app and task each account for about a third of their table. Scores are
multiples of 1/16, so floating-point sums are exact and rankings cannot depend on summation order.
"""

import csv
import io
import json
import random
from datetime import date

from marketscope.sources.archive_csv import HEADER
from marketscope.sources.schemas import ARCHIVE_APPS_SCHEMA, TASK_FIELDS
from tests.support import timestamp_at

NAN = float("nan")
BRANDS = ["olvra", "q corp", "dormo.vo", "c++ [lab]"]
DEVELOPERS = [
    *[
        "Olvra LLC",
        "OLVRA",
        "The Q Corp.",
        "dormo.vo",
        "C++ [Lab] Inc",
        "Olvrações olvra",
    ],
    *[
        "Olvrações",
        "my_olvra",
        "olvra2",
        "Iraq Corporation",
        "dormoxvo",
        "éolvra",
        "",
        " ",
        "NA",
    ],
    *[f"Studio {i}" for i in range(150)],
]
GENRES = (
    ["Tools"] * 7
    + ["Finance"] * 3
    + ["Shopping"] * 3
    + ["Weather", "Photography", "Word", "Tools ", "tools", ""]
)
TITLES = [
    "Easy Notes",
    "Notes notes NOTES",
    "Café Finder",
    "a",
    "",
    'Say "hi", ok\r\nbye\\',
    "Free Budget Lite",
    "🌱" * 45,
]
INSTALLS = [
    -5,
    0,
    1,
    999,
    1000,
    10_000,
    100_000,
    500_000,
    1_000_000,
    10_000_000,
    50_000_000,
    10_000_000_000,
]
COUNTRIES = ["us", "us", "de", "jp", "zz"]
KEYWORDS = [
    "notes",
    "notes",
    "notes",
    "Notes",
    "notes ",
    "",
    "a|b",
    *[f"term {i}" for i in range(35)],
]
APP_IDS = [f"com.example.app{i}" for i in range(500)]
INVALID_IDS = [
    None,
    "",
    "single",
    "1st.app",
    "com.2nd",
    "com.example.app1\n",
    " com.example.app1",
    "com.é",
    "a..b",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, values, missing: float = 0.08):
        return None if self.random() < missing else self.choice(values)

    def app_id(self) -> str:
        return APP_IDS[0] if self.random() < 0.3 else self.choice(APP_IDS)

    def score(self) -> float | None:
        return self.maybe(
            [0.0] * 8 + [NAN, 0.25] + [sixteenths / 16 for sixteenths in range(16, 81)]
        )

    def instant(self):
        return timestamp_at(self.randrange(-4, 30, 2))

    def task(self) -> dict:
        chart = [
            "chart_page",
            self.choice(COUNTRIES),
            self.maybe(["TOOLS", "GAME", ""]),
            None,
            "topgrossing",
        ]
        search = [
            self.choice(["search"] * 9 + ["other"]),
            self.choice(COUNTRIES),
            None,
            self.maybe(KEYWORDS),
            None,
        ]
        hot_key = ["search", "us", None, "notes", None]
        return dict(
            zip(
                TASK_FIELDS,
                self.choice([chart, search, search, search, hot_key, hot_key]),
            )
        )

    def listing(self) -> dict:
        is_hot_developer = self.random() < 0.33
        return {
            "title": self.maybe([*TITLES, f"App {self.randrange(99)}"]),
            "developer": (
                "App Factory"
                if is_hot_developer
                else self.maybe(DEVELOPERS[: self.choice([15, 60, 165])])
            ),
            "developer_id": (
                "factory"
                if is_hot_developer
                else self.maybe([f"dev{self.randrange(4000)}"] * 50 + ["", "é", "Z"])
            ),
            "genre": self.maybe(GENRES),
            "min_installs": self.maybe(INSTALLS),
            "score": self.score(),
            "price": self.maybe(
                [0.0] * 5 + [0.5, 1.0, 2.0, 4.75, 20.0, 20.25, 100.0, NAN]
            ),
            "ratings": self.maybe([-1, 0, 50, 51, self.randrange(10**6)]),
            "reviews": self.maybe(
                [-1, 0, 1, self.randrange(100), self.randrange(10**7)]
            ),
        }


def _make_key(*parts) -> str:
    return "|".join(str(part or "") for part in parts)


def _generate_archive(rng: _RandomDataGenerator) -> list[dict]:
    dates = [
        "2015-06-01",
        "2022-01-11",
        "2022-01-12",
        "2024-03-01",
        "2021-02-30",
        "2021-1-5",
        "2020-01-01 ",
        "0000-00-00",
    ]
    rows = [
        {
            **rng.listing(),
            "app_id": rng.app_id(),
            **{
                flag: rng.maybe([0, 1, 1, 1, 2])
                for flag in ("free", "offers_iap", "ad_supported", "contains_ads")
            },
            **{
                name: rng.maybe([0.0, 0.5, 99.99, 100.0, NAN])
                for name in ("minprice", "maxprice")
            },
            **{f"histogram{stars}": rng.maybe(range(50)) for stars in range(1, 6)},
            "len_screenshots": rng.maybe(range(6)),
            "released_year": rng.maybe(
                [1970, 2009, 2012, 2013, 2015, 2016, 2021, 2022, 2022, 2023]
            ),
            "date_updated": rng.maybe(dates),
        }
        for _ in range(4000)
    ]
    return rows + rows[:300] + rows[:1] * 200


def _generate_archive_records(rng: _RandomDataGenerator) -> list[dict]:
    numbers = [
        "",
        "7",
        "007",
        " 7 ",
        "+7",
        "-0",
        "1000.0",
        "1e3",
        "2.5",
        ".5",
        "5.",
        "1,000+",
        "NaN",
        "inf",
        "1e999",
        "0x10",
    ]
    flags = ["", "1", "0", "True", "YES", "y", " 1"]

    def generate_record() -> str:
        values_by_type = {
            "string": [*TITLES, "NA", " x "],
            "int": numbers + flags,
            "bigint": [*numbers, "9" * 19],
            "double": numbers,
        }
        fields = [
            rng.choice(values_by_type[data_type])
            for data_type in ARCHIVE_APPS_SCHEMA.values()
        ]
        fields[0], fields[-1] = rng.choice(["a.b"] * 9 + [""]), rng.choice(
            ["2020-02-29", "2021-02-29", "soon", ""]
        )
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix(rng.choice(["\r\n"] * 9 + [""]))

    empty_fields = "," * 26
    malformed = [
        "",
        "a.b",
        f"a.b,x{empty_fields},",
        f'a.b,"open{empty_fields}',
        f'a.b,in"side{empty_fields}',
        f'a.b,"x"y{empty_fields}',
        f"a.b,x\ny{empty_fields}",
    ]
    records = [
        ",".join(HEADER),
        '"appId",short',
        *malformed,
        *[generate_record() for _ in range(300)],
    ]
    return [
        {"record_id": record_id, "csv_text": text}
        for record_id, text in enumerate(records)
    ]


def _generate_apps(rng: _RandomDataGenerator) -> list[dict]:
    latest_update, day = 1_776_000_000, 86_400
    ages = [
        0,
        day - 1,
        day,
        30 * day,
        31 * day,
        90 * day,
        180 * day,
        365 * day,
        730 * day,
        731 * day,
    ]
    return [
        {
            **rng.listing(),
            "app_id": app_id,
            "description": rng.maybe(
                [*TITLES, "NA", "null", "007", " padded ", "\r", "\n", '""', "\\N"]
            ),
            **{
                flag: rng.maybe([True, True, False])
                for flag in ("free", "ad_supported", "contains_ads", "in_app_purchases")
            },
            "categories": rng.maybe(
                [[], [{"name": 'A "b"', "id": None}, None], [{"name": "", "id": "X"}]]
            ),
            "screenshots": rng.maybe([[], ["a", None], ["a", "b", "c"]]),
            "histogram": rng.maybe([[], [1, 2, None, 4, 5]]),
            "content_rating": rng.maybe(["Everyone", "Teen", ""]),
            "updated": rng.maybe(
                [
                    0,
                    -9_000_000_000,
                    latest_update * 1000,
                    *[latest_update - age for age in ages],
                ]
            ),
            "scraped_at": rng.maybe([rng.instant()]),
        }
        for app_id in APP_IDS[:400]
    ]


def _generate_fetches(rng: _RandomDataGenerator) -> list[dict]:
    def generate_page() -> str:
        link_prefixes = ["/store/apps/details?id=", "\\u003d", "/store/apps/dev?id="]
        ids = [
            *APP_IDS[:20],
            rng.app_id(),
            rng.app_id(),
            "com.example.2nd",
            "1st.app",
            "single",
            "ends.in.dot.",
        ]
        num_links = rng.choice([0, 5, 20, 20, 9000])
        return "".join(
            rng.choice(link_prefixes) + rng.choice([*ids, rng.choice(APP_IDS)]) + '">'
            for _ in range(num_links)
        )

    def generate_search_results() -> list:
        return [
            rng.choice(INVALID_IDS) if rng.random() < 0.2 else rng.app_id()
            for _ in range(rng.choice([0, 8, 60]))
        ]

    rows = [
        {
            **rng.task(),
            "fetch_id": fetch_id,
            "fetched_at": rng.instant(),
            "pages": rng.maybe(
                [
                    [generate_page()],
                    [generate_page(), generate_page()],
                    [None, generate_page()],
                    [],
                ]
            ),
            "app_ids": rng.maybe([generate_search_results()]),
            "error": rng.maybe(["", "timeout", "é" * 1500], missing=0.4),
        }
        for fetch_id in range(150)
    ]
    return rows + rows[:20] + rows[:1] * 40


def _generate_payloads(rng: _RandomDataGenerator) -> list[dict]:
    def generate_payload() -> str | None:
        listing = rng.listing()
        fields = {
            "appId": "com.example.other",
            "APPID": "ignored",
            **{
                name: listing[name]
                for name in ("title", "developer", "genre", "ratings")
            },
            "minInstalls": rng.maybe(
                [99_999, 100_000, 100_000, 5_000_000, 1e6, "500000", True]
            ),
            "score": rng.maybe([4, 3.5, "4.5"]),
            "price": rng.maybe([0, 1.25]),
            **{
                name: rng.maybe([7, 8], missing=0.3)
                for name in ("maxInstalls", "realInstalls")
            },
            **{
                name: rng.maybe([True, False], 0.3)
                for name in (
                    "sale",
                    "containsAds",
                    "inAppPurchases",
                    "offersIAP",
                    "free",
                )
            },
            "histogram": rng.maybe([[], [1, None, 3]]),
            "categories": rng.maybe([[], [{"name": "A", "id": None}]]),
            "screenshots": rng.maybe([[], ["b", "a"]]),
            "developerInternalID": "007",
            "nested": {"title": "ignored", "sale": True},
        }
        text = json.dumps(
            {key: value for key, value in fields.items() if rng.random() < 0.85}
        )
        return rng.maybe(
            [text] * 20
            + [
                f" {text}\n",
                text[:-1],
                text + "x",
                f"[{text}]",
                "null",
                "",
                "<html>",
                "{}",
            ],
            0.03,
        )

    rows = []
    for visit_id in range(0, 2000, 10):
        app_id = rng.choice([rng.app_id(), rng.choice(APP_IDS[380:])])
        for fetch_id in range(
            visit_id + (rng.random() < 0.1), visit_id + rng.randrange(1, 5)
        ):
            fetch = {
                "fetch_id": fetch_id,
                "fetched_at": rng.instant(),
                "app_id": app_id,
                "country": rng.choice(COUNTRIES),
            }
            error = rng.maybe(["", "x" * 1500], missing=0.85)
            rows.append(
                {
                    **fetch,
                    "baseline_id": visit_id if fetch_id > visit_id else None,
                    "payload": generate_payload(),
                    "error": error,
                }
            )
    return rows + rows[:50]


def _generate_collected_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    statuses = ["pending", "pending", "failed", "done", "skipped_low_installs", "Done"]
    queue = [
        {
            "app_id": app_id,
            "status": "pending" if app_id == APP_IDS[0] else rng.choice(statuses),
            "source_count": rng.choice([-1, 1, 2, 3]),
            **{
                name: rng.maybe([rng.instant()])
                for name in (
                    "first_discovered_at",
                    "last_discovered_at",
                    "processed_at",
                )
            },
            "last_error": rng.maybe(["earlier"], 0.7),
        }
        for app_id in APP_IDS[:1] + APP_IDS[50:470]
    ]
    tasks_by_key = {
        _make_key(*task.values()): task
        for task in (rng.task() for _ in range(60))
        if task["keyword"] != "notes"
    }
    task_rows = [
        {
            **task,
            "task_key": key + rng.choice([""] * 9 + ["?"]),
            "status": rng.choice(["done", "failed"]),
            "app_count": 3,
        }
        for key, task in tasks_by_key.items()
    ]
    signals = []
    for row_id in range(1500):
        sighting = {
            "app_id": rng.app_id(),
            **rng.task(),
            "chart_rank": rng.maybe(range(4)),
        }
        row = {
            **sighting,
            "id": row_id,
            "signal_key": _make_key(*sighting.values()),
            "discovered_at": rng.maybe([rng.instant()]),
        }
        signals.append({**row, "country": rng.maybe([row["country"]])})
    stats = [
        {
            "id": row_id,
            "app_id": rng.app_id(),
            "country": rng.choice(COUNTRIES),
            "scrape_date": date(2026, 4, rng.randrange(10, 14)),
            "min_installs": rng.maybe(INSTALLS[1:]),
            "score": rng.score(),
        }
        for row_id in range(1500)
    ]
    stats_rng = _RandomDataGenerator(len(stats))
    for row in stats:
        row.update(
            free=stats_rng.maybe([True, False, False]),
            price=stats_rng.maybe([0.0, NAN, 0.5, 2.0, 300.0]),
        )
    for row in stats:
        row["ratings"] = stats_rng.maybe([0, 5, 5, 70, 900])
    return {
        "app_queue": queue,
        "discovery_tasks": task_rows,
        "discovery_signals": signals,
        "app_country_stats": stats,
    }


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    kinds = ["category", "common", "local", "local", "core", "unknown"]
    terms = [*KEYWORDS, "notes free", "TOOLS"]
    return {
        "archive_apps": _generate_archive(rng),
        "archive_records": _generate_archive_records(rng),
        "apps": _generate_apps(rng),
        "discovery_fetches": _generate_fetches(rng),
        "detail_payloads": _generate_payloads(rng),
        **_generate_collected_tables(rng),
        "crawl_terms": [
            {
                "term_id": 90 - i,
                "kind": rng.choice(kinds),
                "country": rng.maybe(COUNTRIES),
                "term": rng.choice(terms),
            }
            for i in range(120)
        ],
        "markets": [
            {
                "country": "us",
                "country_name": "United States",
                "modifiers": ["lite", None, "free", "lite"],
            },
            {"country": "de", "country_name": None, "modifiers": []},
            {"country": "jp", "country_name": "Japan", "modifiers": None},
        ],
        "big_tech_names": [{"brand": brand} for brand in BRANDS],
        "exchange_rates": [
            {
                "rate_id": rate_id,
                "country": rng.choice(COUNTRIES[:-1]),
                "rate_date": date(2026, 4, rng.choice([11, 11, 13, 14])),
                "units_per_usd": rng.maybe([0.0, -1.0, NAN, 0.5, 1.0, 150.0]),
            }
            for rate_id in range(30)
        ],
    }
