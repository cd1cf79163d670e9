import base64
import gzip
import hashlib
import io
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.llm import jobs, warc


def brute_force(rows):
    largest = defaultdict(lambda: -1)
    for page_id, html in rows:
        if len(html or b"") >= 1000:
            largest[html] = max(largest[html], page_id)
    return sorted(
        (page_id, len(html), hashlib.sha1(html).hexdigest(), *(
            ("revisit", largest[html]) if html in largest and largest[html] != page_id else ("response", -1)
        ))
        for page_id, html in rows
    )


def found(frame):
    return sorted(tuple(-1 if x is None else x for x in row) for row in frame.collect())


def test_archived_pages_agree_with_the_table(spark, sf001):
    pages = jobs.read(spark, sf001, "pages").select("page_id", "html").collect()
    want = brute_force([(r["page_id"], (r["html"] or "").encode()) for r in pages])
    assert found(jobs.archived_pages(spark, sf001)) == want


@pytest.fixture
def pages(spark):
    """Made-up pages: copies long and short, null and empty ones, one with a line break in its address."""
    long, short = "é" * 500, "x" * 999
    rows = [(i, f"http://a.test/{i}?q=%20", text) for i, text in enumerate([long] * 40 + [short] * 3 + [None, "", long + "z", "\r\n\r\nWARC/1.1"])]
    rows.append((99, "http://a.test/ä\r\nWARC-Type: x", "<p>last</p>" * 5000))
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)


def test_copies_refer_to_the_page_with_the_largest_id(pages):
    folder = tempfile.mkdtemp(prefix="archives-")
    archives = warc.write_archives(pages, folder, archive_bytes=2000)
    assert archives.agg(F.sum("records")).first()[0] == pages.count() < archives.agg(F.sum("bytes")).first()[0]
    assert archives.count() > 5
    read = warc.read_pages(archives)
    rows = [(r["page_id"], (r["html"] or "").encode()) for r in pages.collect()]
    columns = [F.col("id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long")]
    assert found(read.select(*columns)) == brute_force(rows)
    whole = {int(r["id"]): bytes(r["payload"]) for r in read.where("record_type = 'response'").collect()}
    assert whole == {i: dict(rows)[i] for i in whole} and len(whole) == len(rows) - 39
    addresses = {r["id"]: r["url"] for r in read.collect()}
    assert addresses["7"] == "http://a.test/7?q=%20" and addresses["99"] == "http://a.test/%C3%A4%0D%0AWARC-Type:%20x"


def test_archives_follow_the_format(spark, pages):
    """Read with gzip and by hand: every record is a member with its lengths and digests."""
    archives = warc.write_archives(pages, tempfile.mkdtemp(prefix="archives-"))
    for row in archives.collect():
        with open(row["path"], "rb") as file:
            packed = file.read()
        assert len(packed) == row["bytes"]
        content, kinds = gzip.decompress(packed), []
        while content:
            head, _, content = content.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            block, end, content = content[:length], content[length : length + 4], content[length + 4 :]
            assert (version, end) == ("WARC/1.1", b"\r\n\r\n")
            assert fields["WARC-Block-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
            kinds.append(fields["WARC-Type"])
        assert kinds[0] == "warcinfo" and len(kinds) == row["records"] + 1
        assert packed.count(b"\x1f\x8b\x08") >= len(kinds)


def test_damaged_archives_are_refused():
    record = warc.page_record("1", None, b"text", None, "2020-01-01T00:00:00Z")
    other = warc.page_record("2", None, b"more", None, "2020-01-01T00:00:00Z")
    assert [r.fields["warc-record-id"] for r in warc.read_records(io.BytesIO(record + other))] == ["<urn:page:1>", "<urn:page:2>"]
    assert list(warc.read_records(io.BytesIO(b""))) == []
    plain = gzip.decompress(record)
    damaged = {
        "cut off": (record + other)[:-9],
        "unpacked": record + b"no member",
        "length": gzip.compress(plain[:-1]),
        "digest": gzip.compress(plain.replace(b"text", b"test")),
        "header": gzip.compress(b"something else"),
    }
    for reason, content in damaged.items():
        with pytest.raises(warc.ArchiveError, match=reason):
            list(warc.read_records(io.BytesIO(content)))


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = "a page that was stored more than once " * 50
    rows = [(None, "u", text), (None, "u", "only here " * 200), (5, "u", text), (5, "u", text), (3, None, text)]
    table = spark.createDataFrame(rows, "original long, spread string, payload string")
    archives = warc.write_archives(table, tempfile.mkdtemp(prefix="archives-"), "original", "spread", "payload")
    got = sorted((str(r["id"]), r["record_type"], r["refers_to"]) for r in warc.read_pages(archives).collect())
    assert got == [("3", "revisit", "5"), ("5", "response", None), ("5", "response", None), ("None", "response", None), ("None", "revisit", "5")]
    folder = tempfile.mkdtemp(prefix="archives-")
    none = warc.write_archives(table.limit(0), folder, "original", "spread", "payload")
    assert warc.read_pages(none).collect() == []


def test_odd_pages_and_archives_of_others(spark, odd):
    assert jobs.archived_pages(spark, odd).count() == jobs.read(spark, odd, "pages").count()
    folder = tempfile.mkdtemp(prefix="archives-")
    with open(f"{folder}/crawl.warc.gz", "wb") as file:
        file.write(warc.page_record("http://a.test/", "http://a.test/", b"<p>", None, "2020-01-01T00:00:00Z"))
    (page,) = warc.read_pages(warc.list_archives(spark, folder)).collect()
    assert (page["id"], bytes(page["payload"])) == ("http://a.test/", b"<p>")
