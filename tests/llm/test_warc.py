"""Test WARC round trips, deterministic output and interrupted writes. All corruption is simulated."""

import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import random_text, with_colliding_columns
from tests.support import assert_rows_equal, create_df
from viewcrest.llm.files import committed_file
from viewcrest.llm.warc import read_warc, resolve_revisits, write_warc
from viewcrest.llm.warc_records import parse_pages

PAGE_SCHEMA = "page_id long, url string, html string"
SIZE_LIMIT = 4000
DUPLICATE_HTML = "é" * 50
REGULAR_PAGES = [
    (n, f"http://{n % 7}.example/{n}", random_text(n, 150)) for n in range(100, 220)
]

# Each case is (input page, expected stored URL, ID of the original page if this is a revisit).
EDGE_CASES = [
    ((9, "http://z.example/", DUPLICATE_HTML), "http://z.example/", 3),
    ((3, "http://y.example/", DUPLICATE_HTML), "http://y.example/", None),
    ((3, "http://y.example/", DUPLICATE_HTML), "http://y.example/", 3),
    ((None, None, DUPLICATE_HTML), "about:blank", 3),
    ((4, "", "x" * 99), "about:blank", None),
    ((5, "a b\r\nWARC-Type: é", "x" * 99), "a%20b%0D%0AWARC-Type:%20%C3%A9", None),
    ((6, "u", None), "u", None),
    ((7, "u", "\r\n\r\nWARC/1.1\r\n\0"), "u", None),
    ((8, "u", random_text("long", 40_000)), "u", None),
]
PAGES = REGULAR_PAGES + [page for page, *_ in EDGE_CASES]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive") / "with space"
    write_warc(
        with_colliding_columns(spark, PAGES, PAGE_SCHEMA), str(folder), SIZE_LIMIT
    )
    return folder


def read_warc_files(folder):
    return {
        path.name: path.read_bytes() for path in sorted(folder.glob("part-*.warc.gz"))
    }


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        record = decompressor.decompress(content)
        yield record, len(content) - len(decompressor.unused_data)
        content = decompressor.unused_data


def test_round_trip_preserves_all_pages(spark, archive):
    records_df = resolve_revisits(read_warc(spark, str(archive)), "payload")
    expected = [
        (
            page_id,
            url,
            (html or "").encode(),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), url, original_id in EDGE_CASES
        + [(page, page[1], None) for page in REGULAR_PAGES]
    ]
    assert_rows_equal(
        records_df.select("page_id", "url", "payload", "record_type", "refers_to"),
        expected,
    )
    assert records_df.select("record_id").distinct().count() == len(PAGES)


def test_files_are_sorted_filled_to_size_limit_and_listed_in_manifest(spark, archive):
    files = read_warc_files(archive)
    manifest_df = spark.read.json(str(archive / "manifest")).select(
        "file", "n_bytes", "sha256"
    )
    assert_rows_equal(
        manifest_df,
        [(n, len(c), hashlib.sha256(c).hexdigest()) for n, c in files.items()],
    )
    assert len({name.split("-")[1] for name in files}) > 2

    previous_file_size = 0
    for name, content in files.items():
        (warcinfo, _), (_, first_record_size), *other_records = iter_gzip_members(
            content
        )
        assert b"WARC-Type: warcinfo" in warcinfo and name.encode() in warcinfo
        assert len(content) <= SIZE_LIMIT or not other_records
        assert (
            name.endswith("-00000.warc.gz")
            or previous_file_size + first_record_size > SIZE_LIMIT
        )
        previous_file_size = len(content)
    pages = parse_pages(io.BytesIO(gzip.decompress(b"".join(files.values()))))
    urls = [page["url"] for page in pages if page["url"].startswith("http")]
    assert urls == sorted(urls)


def test_rerun_writes_identical_bytes_regardless_of_row_order(spark, archive, tmp_path):
    file_name = next(iter(read_warc_files(archive)))
    (tmp_path / file_name).write_bytes(b"from a run that was stopped")
    (tmp_path / f".{file_name}.1.tmp").write_bytes(b"half a file")
    with pytest.raises(FileNotFoundError, match="no finished archive"):
        read_warc(spark, str(tmp_path))
    pages_df = create_df(spark, PAGES[::-1], PAGE_SCHEMA).repartition(5)
    write_warc(pages_df, str(tmp_path), SIZE_LIMIT)
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path), SIZE_LIMIT)

    content = read_warc_files(tmp_path)[file_name]
    (tmp_path / file_name).write_bytes(
        content[: -list(iter_gzip_members(content))[-1][1]]
    )
    with pytest.raises(PythonException, match="the manifest lists"):
        read_warc(spark, str(tmp_path)).count()


def test_rejects_record_with_digest_mismatch(archive):
    decompressed = gzip.decompress(next(iter(read_warc_files(archive).values())))
    with pytest.raises(ValueError, match="digest"):
        list(parse_pages(io.BytesIO(decompressed.replace(b"200 OK", b"404 OK"))))


def test_failed_write_leaves_no_file(tmp_path):
    with pytest.raises(ConnectionError), committed_file(
        f"file:{tmp_path}/name"
    ) as stream:
        stream.write(b"half")
        assert not (tmp_path / "name").exists()
        raise ConnectionError
    assert not any(tmp_path.iterdir())
