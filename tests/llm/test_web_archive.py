"""Archived pages read back whole, and captures come out in global order."""

from __future__ import annotations

import hashlib
import random

import pytest

from gridspark.llm import web_archive
from gridspark.llm.web_archive import LoserTree, merge_captures, records, url_key, write_archives


def test_loser_tree_merges():
    rng = random.Random(1)
    for count in range(0, 9):
        runs = [sorted((rng.randrange(30), i) for _ in range(rng.randrange(12))) for i in range(count)]
        merged = list(LoserTree([iter(r) for r in runs]))
        assert merged == sorted(x for r in runs for x in r)


def test_url_key():
    assert url_key("https://www.News.Example.com/a/?b=1#c") == "com,example,news)/a?b=1"
    assert url_key(None) == ")/" and url_key("http://[bad") == "http://[bad"


@pytest.mark.parametrize("fan_in", [2, 128])
def test_archives_read_back(spark, monkeypatch, fan_in):
    monkeypatch.setattr(web_archive, "FAN_IN", max(4, fan_in))
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 4_000)
    rng = random.Random(2)
    pages = []
    for i in range(300):
        html = rng.choice(["", None, "short", "é" * 50, "x" * 99, "same\r\n\r\n" * 40, f"<p>{i}\r\n\r\n</p>" * rng.randrange(1, 90)])
        pages.append((i, rng.choice([f"http://h{i % 7}.example.com/p{i}", None, "bad\nurl"]), html))
    pages += [(None, "http://x.org/", None), (5, *pages[5][1:])]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(5)
    archives = write_archives(df)
    rows = merge_captures(archives).collect()
    assert len(rows) == len(pages)

    first: dict[bytes, int] = {}
    for page_id, _, html in sorted(p for p in pages if p[0] is not None):
        first.setdefault((html or "").encode(), page_id)
    texts = {p[0]: (p[2] or "").encode() for p in pages}
    for row in rows:
        payload = texts[row["page_id"]]
        origin = first[payload] if len(payload) >= 100 else row["page_id"]
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert row["payload_bytes"] == len(payload)
        assert (row["record_type"], row["refers_to"]) == (
            ("response", None) if origin == row["page_id"] else ("revisit", origin))
    keys = [(r["url_key"], r["captured_at"], -1 if r["page_id"] is None else r["page_id"]) for r in rows]
    assert keys == sorted(keys)
    stored = {h["WARC-Record-ID"]: p for r in archives.collect() for _, h, p in records(r["archive"]) if h["WARC-Type"] == "response"}
    assert all(texts[int(k[10:-1])] == p for k, p in stored.items() if "None" not in k)


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert merge_captures(write_archives(none)).count() == 0


def test_archives_of_several_days_merge_by_url_and_time(spark):
    """Addresses that begin alike, one with a space, each captured on three days."""
    urls = ["http://x.org/a", "http://x.org/a 1", "http://x.org/a!", "http://x.org/a/b", "http://x.org/"]
    pages = spark.createDataFrame([(i, url, f"page {i}") for i, url in enumerate(urls)], "page_id long, url string, html string")
    days = ["2025-03-02T00:00:00Z", "2024-12-31T23:59:59Z", "2025-03-01T12:00:00Z"]
    archives = [write_archives(pages.repartition(2), day) for day in days]
    rows = merge_captures(archives[0].unionByName(archives[1]).unionByName(archives[2])).collect()
    found = [(r["url_key"], r["captured_at"]) for r in rows]
    assert found == sorted(found) and len(set(found)) == len(urls) * len(days)
    assert [r["captured_at"] for r in rows[:3]] == sorted(days)
