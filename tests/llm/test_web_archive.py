"""Archives: an exact round trip, whatever the payload holds."""

import base64
import gzip
import hashlib
import glob

import pytest

from navlake.llm.web_archive import read_captures, write_archive

# Payloads made up for the test; some imitate record boundaries.
ROWS = [
    (1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "http://a/\r\n4", ""),
    (5, "http://a/5", "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n"), (6, "http://a/6", "ends\r\n\r\n"),
    (7, "http://a/7", "\r\n"), (8, "http://a/8", "\r\r\n\r\n\r\n\r"), (9, "http://a/9", "long " * 400_000), (None, "http://a/0", "<p>é</p>"),
]


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame([(*r, "x") for r in ROWS], "page_id long, url string, html string, digest string")
    write_archive(pages.repartition(2), f"file://{tmp_path}/archive", least)
    captures = {r.metadata.fields.get("page-id"): r for r in read_captures(spark, f"file://{tmp_path}/archive").collect()}
    assert len(captures) == len(ROWS)
    for page, url, html in ROWS:
        capture, payload = captures[page and str(page)], (html or "").encode()
        same = [p for p, _, h in ROWS if (h or "") == (html or "") and p and len(payload) >= least]
        response = len(same) < 2 or page == max(same)
        assert capture.response.record_type == ("response" if response else "revisit")
        assert bytes(capture.response.payload) == (payload if response else b"")
        assert capture.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert capture.response.digest_holds is (True if response else None)
        assert capture.metadata.fields["payload-bytes"] == str(len(payload))
        assert capture.metadata.fields.get("refers-to") == (None if response else str(max(same)))
        assert capture.request.record_type == "request"
        assert capture.response.uri == (url and url.replace("\r\n", "%0D%0A"))
    raw = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_path}/archive/*.gz"))
    assert raw.startswith(b"WARC/1.1\r\n") and raw.endswith(b"\r\n\r\n")


def test_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/none")
    assert read_captures(spark, f"file://{tmp_path}/none").collect() == []
