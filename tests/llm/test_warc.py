"""All pages in these tests are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from basketline.llm.capture_index import build_capture_histories, url_key
from basketline.llm.loser_tree import merge_runs
from basketline.llm.warc import UNKNOWN_TIME, read_archives, write_archives
from basketline.llm.warc_records import Record, read_records
from tests.llm.corpus import generate_prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


@given(st.lists(st.lists(st.integers(0, 30)).map(sorted), max_size=11))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_read_records_raises_on_truncated_archive():
    data = Record({"WARC-Type": "response"}, {}, b"payload").compressed() * 2
    assert [record.payload for _, _, record in read_records(io.BytesIO(data))] == [
        b"payload"
    ] * 2
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(data[:-3])))


def test_url_keys_are_canonical(spark):
    expected_keys = {
        "https://www.Example.com/A/?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://user@example.com:80": "com,example)/",
        "http://blog.example.org:8080/a//b": "org,example,blog:8080)/a//b",
        "example.net/a@b": "net,example)/a@b",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    embedded_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 5
    html_bodies = [
        at_threshold,
        below_threshold,
        embedded_warc,
        None,
        "",
        generate_prose(1, 100_000),
    ]
    rows = [(i - 4, f"http://example.com/{i}", html_bodies[i % 6]) for i in range(18)]
    rows += [
        rows[0],
        rows[6],
        (50, None, embedded_warc),
        (51, "http://a.example/a b\r\nc: d", "own"),
        (None, "", at_threshold),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "digest", "archive", "fetched_at"
    )
    write_archives(pages_df, str(tmp_path))
    captures = read_archives(spark, str(tmp_path), with_payloads=True).collect()

    def build_expected_capture(page_id, url, html):
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        record_fields = (
            ("revisit", canonical_id, None)
            if len(payload) >= 100 and page_id != canonical_id
            else ("response", None, payload)
        )
        url = url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        return (
            page_id,
            url,
            UNKNOWN_TIME,
            *record_fields[:2],
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_fields[2],
        )

    assert Counter((*row[:7], row.payload) for row in captures) == Counter(
        build_expected_capture(*row) for row in rows
    )
    for row in captures:
        gzip_member = (tmp_path / "archives" / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )


def test_capture_index_is_globally_sorted_with_skewed_urls(spark, tmp_path):
    rng = random.Random(0)
    start = datetime(2024, 11, 3, 7, tzinfo=timezone.utc)
    urls = [
        "https://www.hot.example/",
        *(f"http://{host}.example/{path}" for host in "abé🙂～" for path in range(20)),
    ]
    timestamps = [start + timedelta(minutes=rng.randrange(200)) for _ in range(900)]
    rows = [
        (n, urls[0] if n % 3 == 0 else rng.choice(urls), f"page {n}", timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    write_archives(
        spark.createDataFrame(rows, f"{PAGE_SCHEMA}, fetched_at timestamp"),
        str(tmp_path),
        archive_bytes=60_000,
    )
    index = sorted(
        build_capture_histories(read_archives(spark, str(tmp_path)), 40).collect(),
        key=lambda row: row.position,
    )

    assert [row.position for row in index] == list(range(900)) and len(
        {row.archive for row in index}
    ) > 5
    assert index == sorted(
        index, key=lambda row: (row.url_key, row.fetched_at, row.archive, row.offset)
    )
    assert {row.page_id: row.fetched_at for row in index} == {
        n: f"{timestamp:%Y-%m-%dT%H:%M:%SZ}" for n, _, _, timestamp in rows
    }
    total_counts = Counter(row.url_key for row in index)
    running_counts = Counter()
    for row in index:
        assert (row.capture_no, row.n_captures) == (
            running_counts[row.url_key],
            total_counts[row.url_key],
        )
        running_counts[row.url_key] += 1
