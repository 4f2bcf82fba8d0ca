"""Test title decoding and the two queries that use it against a pure Python reference."""

import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    fetch_sql_rows,
)
from viewcrest.functions.titles import decode_title
from viewcrest.queries.blacklist import blacklist_spelling_misses
from viewcrest.queries.rankings import decoded_title_top_pages
from viewcrest.queries.shared_sql import COUNTED_CTE


def decode(title):
    raw_bytes = re.sub(
        rb"%([0-9A-Fa-f]{2})", lambda match: bytes([int(match[1], 16)]), title.encode()
    )
    try:
        decoded = raw_bytes.decode()
    except UnicodeDecodeError:
        decoded = title
    return unicodedata.normalize("NFC", title) if decoded == title else decode(decoded)


def fetch_pages_and_entries(data_dir):
    totals_sql = (
        "SELECT domain_code, page_title, sum(count_views) FROM counted GROUP BY ALL"
    )
    entries_sql = "SELECT DISTINCT * FROM blacklist WHERE COLUMNS(*) IS NOT NULL"
    return fetch_sql_rows(data_dir, f"WITH {COUNTED_CTE} {totals_sql}"), set(
        fetch_sql_rows(data_dir, entries_sql)
    )


def test_decodes_nested_percent_encoding_until_invalid_utf8(spark):
    cases = {
        "Caf%C3%A9": "Café",
        "Caf%25c3%25a9": "Café",
        "Cafe\u0301": "Café",
        "Cafe%CC%81": "Café",
        "a+b%20c": "a+b c",
        "100%_%zz_%41": "100%_%zz_A",
        "%41%C3": "%41%C3",
        "%2541%25C3": "%41%C3",
        "%ED%A0%80": "%ED%A0%80",
        "Plain": "Plain",
        "": "",
        None: None,
    }
    titles_df = create_df(spark, [(title,) for title in cases], "title string")
    assert (
        dict(titles_df.select("title", decode_title(col("title"))).collect()) == cases
    )


def test_blacklist_spelling_misses_matches_reference(spark, data_dir):
    pages, entries = fetch_pages_and_entries(data_dir)
    title_variants = defaultdict(list)
    for domain, title in entries:
        title_variants[domain, decode(title)].append(title)
    expected = [
        (
            domain,
            title,
            decode(title),
            min(title_variants[domain, decode(title)]),
            views,
        )
        for domain, title, views in pages
        if (domain, title) not in entries and (domain, decode(title)) in title_variants
    ]
    assert expected
    assert_rows_equal(blacklist_spelling_misses(spark, data_dir), expected)


@pytest.mark.parametrize("query", [decoded_title_top_pages, blacklist_spelling_misses])
def test_decode_udf_runs_only_after_aggregation(spark, sample_dir, query):
    plan_above_scan = get_physical_plan(query(spark, sample_dir)).partition("FileScan")[
        0
    ]
    after_agg, _, before_agg = plan_above_scan.partition("partial_sum(count_views")
    assert after_agg.count("EvalPython") == 1 and "EvalPython" not in before_agg


@pytest.mark.usefixtures("either_join")
def test_decoded_title_top_pages_matches_reference(spark, data_dir):
    pages, entries = fetch_pages_and_entries(data_dir)
    blacklisted = {(domain, decode(title)) for domain, title in entries}
    views_by_domain = defaultdict(lambda: defaultdict(list))
    for domain, title, views in pages:
        if (domain, decode(title)) not in blacklisted:
            views_by_domain[domain][decode(title)].append(views)
    expected = [
        (domain, rank, title, sum(title_views[title]), len(title_views[title]))
        for domain, title_views in views_by_domain.items()
        for rank, title in enumerate(
            sorted(title_views, key=lambda t: (-sum(title_views[t]), t))[:25], 1
        )
    ]
    assert_rows_equal(decoded_title_top_pages(spark, data_dir), expected)
