"""URL rules and WARC archives."""

from __future__ import annotations

import hashlib
import io
import zipfile

import pytest

from ledgerflow.llm import url_rules, warc_archives

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"),
         ("Example.net", "/en/xy/", "allow"), ("a.example.net", "/e", "block"), ("org", "", "block"),
         ("org", "/é", "allow"), ("org", "/é", "block")]
URLS = ["http://example.net/en/x1", "https://A.Example.NET/en/xy/?q", "http://net", "http://net/",
        "http://examplenet/", "x://b.org", "x://b.org/é/1#f", "no scheme", "", None,
        "http://example.net/en/z?x=://y.org/", "http://example.net/fr", "http://org.net?/en/",
        "http://a.example.net/en/", "http://a.example.net/en/", "http://.net/a\nb"]


def _judge(url):
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c < "\x7f" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, action) for h, p, action in RULES
            if f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "host long, url string")
    pages = pages.selectExpr("host AS page_id", "url", "'x' AS rule", "1 AS domain")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    rows = url_rules.judge_urls(pages, rules).collect()
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert found == {i: _judge(url) for i, url in enumerate(URLS)}
    assert {r["verdict"] for r in url_rules.judge_urls(pages, rules.limit(0), "block").collect()
            } == {"block"}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_large_domains_are_split(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "SWEPT", 3)
    test_rules(spark)


def test_archives(spark):
    long, other = "<p>é</p>" * 200, "y" * 1000
    html = [long, long, long, other, "short", "short", None, "", other[:-1], other[:-1], "a\r\n\r\nb"]
    ids = [4, 9, 2, 3, 5, 6, 7, 8, 10, 11, None]
    pages = spark.createDataFrame([(i, "http://x/\r\ny", h) for i, h in zip(ids, html, strict=True)],
                                  "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in warc_archives.archive_round_trip(pages).collect()}
    for i, text in zip(ids, html, strict=True):
        raw = (text or "").encode()
        assert rows[i]["payload_bytes"] == len(raw)
        assert rows[i]["payload_digest"] == hashlib.sha1(raw).hexdigest()
        assert rows[i]["refers_to"] == (9 if i in (4, 2) else None)
        assert rows[i]["record_type"] == ("revisit" if i in (4, 2) else "response")
    assert warc_archives.archive_round_trip(pages.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_zip_directory(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)  # a low limit makes ZIP64 fields
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        archive.comment = b"note"
        archive.writestr("first", b"x" * 50)
        archive.writestr("folder/second", b"second member", zipfile.ZIP_STORED)
        archive.writestr("packed", b"z" * 50, zipfile.ZIP_DEFLATED)
    found = warc_archives.members(file)
    assert list(found) == ["first", "folder/second", "packed"]
    start, end = warc_archives.stored_range(file, found["folder/second"])
    assert file.getvalue()[start:end] == b"second member"
    with pytest.raises(ValueError, match="compressed"):
        warc_archives.stored_range(file, found["packed"])
    with pytest.raises(ValueError, match="not a ZIP"):
        warc_archives.members(io.BytesIO(b"plain text"))
