"""Generators for small test tables that cover edge cases.

All data is synthetic, including the deliberately malformed lines and escape sequences.
The hours span the test session time zone's DST transition, when 02:00 skips to 03:00.
"""

from datetime import datetime, timedelta
from itertools import product
from random import Random

FIRST_HOUR = datetime(2024, 3, 9, 20)
HOURS = [
    FIRST_HOUR + timedelta(hours=offset)
    for offset in range(54)
    if offset not in (9, 30, 31)
]
LOOKUP_HOURS = [
    datetime(2024, 2, 26, 17),
    datetime(2024, 2, 26, 18),
    datetime(2024, 2, 27, 18),
]

DOMAINS = [
    *["aa"] * 4,
    "aa.m",
    "aa.m.d",
    "aa.d",
    "AA",
    "#aa",
    "aa.M",
    "aa.m.",
    ".m",
    "",
    None,
]
TITLES = [
    *(f"Page_{i}" for i in range(14)),
    *[
        "",
        "-",
        "NULL",
        "\\N",
        "0471",
        "#",
        "a,b",
        '"open',
        '"Q"',
        'In"ner',
        "Back\\",
        "tab\t",
    ],
    *[
        "Café",
        "Cafe\u0301",
        "Caf%C3%A9",
        "Caf%c3%a9",
        "Caf%25C3%25A9",
        "Caf%C3",
        "%25FF",
        "100%",
    ],
    *["a+b", "a%2Bb", "\uffee", "\U0001f600", "\u00a0"],
    *["Tool:x", "Tool:y:z", "Saga:_2", ":x", "x:"],
    "long" * 2000,
    None,
]
TITLES_WITH_WHITESPACE = [" padded ", "two words", "line\nbreak", "carriage\r\nreturn"]
COUNTS = [1, 1, 1, 2, 2, 3, 7, 49, 50, 60, 400, 0, -4, None, 2**53 + 1]
COUNT_STRINGS = [
    *["+7", "007", "-3", "-0", "1.5", "1e3", "", "5\t", "\u0663", "+"],
    *[str(2**63), str(2**40)],
]
MALFORMED_LINES = [
    "",
    " ",
    "    ",
    "\t",
    "   0",
    "aa",
    "aa Only_two",
    " aa Shifted 4",
    "aa\tTabs\t4",
]
DATES = [
    *[None, "", "2024-03-10-01", "2024-03-10-02", "2024-03-10-05"],
    *["2023-02-29-00", "2024-02-29-23"],
    *[
        "2024-03-10-24",
        "2024-3-1-2",
        " 2024-03-10-01",
        "2024-03-10-01\n",
        "0000-01-01-00",
        "soon",
    ],
]
BUCKETS = [
    *[
        "reports-main",
        "a",
        "a.b-c",
        "a-.b",
        "1.2.3",
        "1234.2.3.4",
        "1.2.3.4.5",
        "1.2.3.4",
        None,
    ],
    *["", "A", "a-", "-a", "a.", ".a", "a..b", "a.-b", "a_b", "a\n"],
]


def build_edge_case_tables():
    rng = Random(7)
    return {
        "page_views": _generate_page_views(rng),
        "restated_views": _generate_restated_views(rng),
        "dump_lines": _generate_dump_lines(rng),
        "blacklist": _generate_blacklist(rng),
        "blacklist_edits": _generate_blacklist_edits(rng),
        "run_requests": _generate_run_requests(rng),
        "output_listing": _generate_output_listing(rng),
        "source_files": _generate_source_files(rng),
    }


def _random_page(rng):
    return rng.choice(DOMAINS), rng.choice(TITLES + TITLES_WITH_WHITESPACE)


def _generate_page_views(rng):
    delays = [
        *(timedelta(minutes=minutes) for minutes in (61, 62, 75, 90, 60 * 24, 60 * 30)),
        timedelta(hours=1, microseconds=-1),
        timedelta(hours=24, microseconds=1),
    ]
    rows = [
        (hour, *_random_page(rng), rng.choice(COUNTS), hour + rng.choice(delays))
        for hour in HOURS[1:-1]
        for _ in range(rng.choice([3, 60, 150]))
    ]
    invalid_row = (HOURS[0], None, None, None, HOURS[1])
    blacklisted_row = (HOURS[-1], "aa", "Page_0", 9, HOURS[-1])
    historical_rows = [
        (hour, "aa", title, 5, FIRST_HOUR)
        for hour in LOOKUP_HOURS
        for title in ("Old", None)
    ]
    duplicates = rng.sample(rows, 300)
    return [
        *rows,
        *duplicates,
        *_generate_hourly_series(),
        invalid_row,
        blacklisted_row,
        *historical_rows,
    ]


def _generate_hourly_series():
    """Generate series of 23, 24 and more hours, with constant, outlier and very large counts."""
    counts_by_title = {
        "Too_few": [3] * 23,
        "": [3] * 24,
        "Outliers": [1, 2] * 20 + [9, 400, 2**53 + 1],
        "Rising": range(1, 40),
        "Falling": range(40, 0, -1),
    }
    return [
        (hour, "bb", title, count, hour + timedelta(hours=2))
        for title, counts in counts_by_title.items()
        for hour, count in zip(HOURS[1:], counts)
    ]


def _generate_restated_views(rng):
    deliveries = [
        (HOURS[2], HOURS[20]),
        (HOURS[2], HOURS[21]),
        (FIRST_HOUR + timedelta(hours=9), FIRST_HOUR),
    ]
    rows = [
        (hour, *_random_page(rng), rng.choice(COUNTS), delivered_at)
        for hour, delivered_at in deliveries
        for _ in range(120)
    ]
    return [
        *rows,
        (HOURS[4], "aa", "Page_0", 5, FIRST_HOUR),
        (HOURS[5], None, None, None, FIRST_HOUR),
    ]


def _dump_file_name(hour):
    return f"{hour + timedelta(hours=1):pageviews-%Y%m%d-%H0000.gz}"


def _generate_dump_lines(rng):
    def random_lines(n_lines, count_strings):
        return [
            f"{rng.choice(DOMAINS[:-2])} {rng.choice(TITLES) or ''} {rng.choice(count_strings)} 0"
            for _ in range(n_lines)
        ]

    lines_by_file = {
        _dump_file_name(HOURS[3]): random_lines(200, "1237") + MALFORMED_LINES,
        _dump_file_name(HOURS[4]): random_lines(200, COUNT_STRINGS) + MALFORMED_LINES,
        _dump_file_name(HOURS[5]): random_lines(19, "12") + ["aa"],
        _dump_file_name(HOURS[6]): random_lines(18, "12") + ["aa"],
        _dump_file_name(HOURS[8]): ["", " "],
        _dump_file_name(HOURS[9]): ["aa Page_0 4 0"],
        _dump_file_name(HOURS[10]): random_lines(150, "12"),
        _dump_file_name(HOURS[7]) + ".tmp": random_lines(5, "9"),
        "pageviews-20240230-010000.gz": random_lines(5, "9"),
        "checksums.txt": ["aa Stray 9 0"],
    }
    return [
        (name, 3 * i, line)
        for name, lines in lines_by_file.items()
        for i, line in enumerate(lines)
    ]


def _generate_blacklist(rng):
    fixed_rows = [
        ("aa", "Page_0"),
        ("aa", "Page_0"),
        ("aa", "Caf%C3%A9"),
        ("zz", "Never"),
        (None, None),
    ]
    return [
        *fixed_rows,
        ("aa", None),
        (None, "Page_1"),
        *(_random_page(rng) for _ in range(25)),
    ]


def _generate_blacklist_edits(rng):
    pages = [
        ("aa", "Page_0"),
        ("aa", "Page_1"),
        *(_random_page(rng) for _ in range(20)),
    ]
    edit_ids = rng.sample(range(2**60, 2**60 + 1000), 150)
    return [
        (
            edit_id,
            rng.choice(HOURS[::6]) + timedelta(microseconds=rng.choice([0, 0, 1])),
            rng.choice(["add", "add", "remove", "remove", "ADD", None]),
            *rng.choice(pages),
        )
        for edit_id in edit_ids
    ]


def _generate_run_requests(rng):
    request_args = [
        *(
            (start, end, rng.choice(BUCKETS[:3]))
            for start, end in product(DATES, DATES)
        ),
        *((None, None, bucket) for bucket in BUCKETS),
        ("2023-01-01-00", "2024-04-01-00", "reports-main"),
    ]
    submitted_at = datetime(2024, 3, 11, 2, 59, 59, 999999)
    return [(2**40 + i, submitted_at, *args) for i, args in enumerate(request_args)]


def _generate_output_listing(rng):
    data_file_names = ["a.csv.gz", "b.csv.gz", "_temporary/0/c.csv.gz", "d\n.csv.gz"]
    file_names = ["", "_SUCCESS", "_success", *data_file_names]
    prefixes = [
        *(f"pageviews/datetime={hour:%Y-%m-%d-%H}/" for hour in HOURS[::5]),
        *["pageviews/datetime=2024-03-10-00.old/", "pageviews/datetime=2024-02-30-00/"],
        "backup/pageviews/datetime=2024-03-10-00/",
    ]
    return [
        (bucket, prefix + name, rng.randrange(100), FIRST_HOUR)
        for bucket, prefix in product(BUCKETS[:3], prefixes)
        for name in rng.sample(file_names, rng.randint(1, 4))
    ]


def _generate_source_files(rng):
    directories = ["2024/2024-03", "2024/2024-03", "2024/2024-02"]
    delays = [timedelta(seconds=seconds) for seconds in (3599.5, 3600, 4000.5, 90000)]
    rows = [
        (_dump_file_name(hour), rng.choice(directories), hour + rng.choice(delays))
        for hour in rng.choices(HOURS, k=90)
    ]
    invalid_names = ["checksums.txt", "2024-01-01-00", "pageviews-20240101-240000.gz"]
    return [*rows, *((name, directories[0], FIRST_HOUR) for name in invalid_names)]
