"""Pages survive a round trip through archives."""

import base64
import hashlib
import random

import zstandard
from corpus_rows import sentence

from sentimill.llm import archives


def test_round_trip(spark, tmp_path):
    rng = random.Random(11)
    # Made-up pages: one payload many times, odd urls, empty and missing html, a large page.
    html = ["<p>same</p>"] * 40 + ["", None, "é\r\n\r\nWARC/1.1", sentence(rng, 300_000)] + [sentence(rng, 50) for _ in range(30)]
    rows = [(i, rng.choice([None, "http://a b/é\r\n?q", "http://x/"]), text, "extra") for i, text in enumerate(html)] + [(None, None, "<p>same</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, bundle string").repartition(3)
    index = archives.write_archives(pages, str(tmp_path), date="2024-01-01T00:00:00Z")
    found = archives.read_archives(index).collect()
    assert len(found) == len(rows)
    last = {(text or ""): i for i, text in enumerate(html)}
    payloads = {r["key"]: r["payload"] for r in found if r["record_type"] == "response"}
    for r in found:
        text = (html[int(r["key"])] or "") if r["key"] else "<p>same</p>"
        assert r["payload_bytes"] == len(text.encode())
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        if r["key"] and last[text] != int(r["key"]):
            assert (r["record_type"], r["refers_to"]) == ("revisit", str(last[text]))
            assert bytes(payloads[r["refers_to"]]) == text.encode()
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, text.encode())
    # The index leads to each record alone, and any Zstandard reader can read a bundle through.
    for entry in index.collect():
        frame = archives.read_frame(entry["bundle"], entry["frame_at"], entry["frame_size"])
        headers, *_ = archives.parse_record(frame, entry["offset"])
        assert headers["WARC-Record-ID"] == f"<urn:page:{entry['key'] or ''}>"
    with open(entry["bundle"], "rb") as source:
        assert zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True).read().startswith(b"WARC/1.1")


def test_page_with_two_payloads_keeps_both(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "aa"), (1, "u", "bb"), (2, "u", "aa")], "page_id int, url string, html string")
    found = archives.read_archives(archives.write_archives(pages, str(tmp_path), date="2024-01-01T00:00:00Z")).collect()
    assert sorted((r["key"], r["refers_to"] or "", bytes(r["payload"] or b"")) for r in found) == [("1", "", b"bb"), ("1", "2", b""), ("2", "", b"aa")]


def test_small_payloads_are_not_linked_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "aa"), (2, "u", "aa"), (3, "u", "bbbb"), (4, "u", "bbbb")], "page_id int, url string, html string")
    index = archives.write_archives(pages, str(tmp_path), date="2024-01-01T00:00:00Z", least_bytes=3)
    kinds = {r["key"]: r["record_type"] for r in archives.read_archives(index).collect()}
    assert kinds == {"1": "response", "2": "response", "3": "revisit", "4": "response"}
    assert archives.read_archives(archives.write_archives(pages.limit(0), str(tmp_path), date="2024-01-01T00:00:00Z")).count() == 0
