"""Test downloading dumps and the blacklist, using file URLs and mock HTTP responses."""

import gzip
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.errors import PySparkException

from tests.support import snapshot_mtimes, hour, key
from viewcrest.jobs.hourly_report import WorkList, run_report
from viewcrest.jobs.mirror import mirror_dumps
from viewcrest.sources import web
from viewcrest.sources.dumps import get_dump_path

URL = "https://dumps.example/list"


def mock_http_response(monkeypatch, status, body=b"", undelivered=0):
    def fake_urlopen(url, timeout):
        if status != 200:
            raise HTTPError(url, status, "", None, None)
        response = BytesIO(body)
        response.length = undelivered
        return response

    monkeypatch.setattr(web, "urlopen", fake_urlopen)


def test_mirror_preserves_dump_lines_and_is_idempotent(
    spark, site, tmp_path, monkeypatch
):
    monkeypatch.setattr(web, "_BATCH_BYTES", 100)
    source_dump = site.add_dump(0, [f"aa Café_{i} {i} 0" for i in range(300)])
    site.add_dump(2, [])
    source_url = site.source.as_uri()
    mirror_dir = str(tmp_path / "copy")

    work_list = mirror_dumps(
        spark, source_url, mirror_dir, key(0), key(3), connections=2
    )
    assert work_list == WorkList(due=[hour(0), hour(2)], skipped=[], missing=[hour(1)])
    contents = [
        gzip.decompress(Path(get_dump_path(mirror_dir, dump_hour)).read_bytes())
        for dump_hour in work_list.due
    ]
    assert contents == [gzip.decompress(source_dump.read_bytes()), b"\n"]

    before = snapshot_mtimes(mirror_dir)
    assert mirror_dumps(spark, source_url, mirror_dir, key(0), key(3)) == WorkList(
        [], work_list.due, [hour(1)]
    )
    assert snapshot_mtimes(mirror_dir) == before


def test_truncated_download_leaves_no_partial_dump(spark, site, tmp_path):
    dump = site.add_dump(0, ["aa A 1 0"])
    dump.write_bytes(dump.read_bytes()[:-6])
    with pytest.raises(PySparkException, match="EOFError"):
        mirror_dumps(spark, site.source.as_uri(), str(tmp_path / "copy"), key(0))
    assert not list((tmp_path / "copy").rglob("pageviews-*"))


def test_report_reads_blacklist_from_url(spark, site, monkeypatch):
    monkeypatch.setattr(web, "WEB_SCHEMES", ("file",))
    site.blacklist.write_bytes(b"aa Banned\r\n")
    site.add_dump(0, ["aa A 1 0", "aa Banned 2 0"])
    run_report(
        spark, str(site.source), site.blacklist.as_uri(), str(site.output), key(0)
    )
    assert site.published(0) == ["aa A 1"]


def test_skip_absent_ignores_http_404(monkeypatch):
    mock_http_response(monkeypatch, 404)
    assert list(web.fetch_lines(URL, skip_absent=True)) == []


@pytest.mark.parametrize(("status", "skip_absent"), [(404, False), (503, True)])
def test_unskipped_http_errors_are_raised(monkeypatch, status, skip_absent):
    mock_http_response(monkeypatch, status)
    with pytest.raises(HTTPError):
        list(web.fetch_lines(URL, skip_absent))


def test_truncated_plain_text_response_raises(monkeypatch):
    mock_http_response(monkeypatch, 200, b"aa A\naa B", undelivered=7)
    with pytest.raises(ConnectionError, match="7 bytes early"):
        list(web.fetch_lines(URL))
