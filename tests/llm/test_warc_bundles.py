import hashlib

import zstandard
from pyspark.sql import functions as F

from trailwatch.llm import warc_bundles
from trailwatch.llm.warc_bundles import fetch_record, read_bundles, write_bundles


def test_round_trip_and_seek(table, tmp_path):
    long = "<p>é\r\n\r\nContent-Length: 7\r\n" * 60
    pages = [(k, f"http://x/{k}", t, 1) for k, t in enumerate([None, "", "a", "a", long, long, long, "b" * 999, "b" * 999, "c" * 1000, "c" * 1000, "d" * 50_000])]
    folder = str(tmp_path / "bundles")
    index = write_bundles(table("page_id long, url string, html string, digest int", pages + [(None, "u", "lost", 1), (90, None, "x", 1)]), folder, frame_bytes=3000, bundle_bytes=4000)
    got = {r.id: r for r in read_bundles(index, folder).collect()}
    holder = {4: 6, 5: 6, 9: 10}
    for k, url, text, _ in pages:
        data = (text or "").encode()
        r = got[k]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", holder[k]) if k in holder else ("response", None))
        assert r.payload == (b"" if k in holder else data)
    assert len(got) == len(pages) + 2
    assert (got[None].url, got[None].record_type, got[None].payload) == ("u", "response", b"lost")
    for r in index.collect():
        assert fetch_record(folder, r.bundle, r.frame, r.offset, r.length)["payload"] == got[r.id].payload
    for file in (tmp_path / "bundles").iterdir():
        with file.open("rb") as f:
            assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read().startswith(b"WARC/1.1\r\n")


def test_empty_table(table, tmp_path):
    folder = str(tmp_path / "none")
    assert read_bundles(write_bundles(table("page_id long, url string, html string", []), folder), folder).count() == 0


def test_repeated_ids_keep_their_payloads(table, tmp_path):
    a, b = "a" * 2000, "b" * 2000
    folder = str(tmp_path / "repeated")
    index = write_bundles(table("page_id long, url string, html string", [(5, "u", a), (9, "u", a), (5, "u", b)]), folder)
    got = sorted((r.id, r.record_type, r.refers_to or 0, r.payload) for r in read_bundles(index, folder).collect())
    assert got == [(5, "response", 0, b.encode()), (5, "revisit", 9, b""), (9, "response", 0, a.encode())]


def test_tasks_follow_the_bytes(table, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_bundles, "TASK_BYTES", 100_000)
    folder = str(tmp_path / "many")
    index = write_bundles(table("page_id long, url string, html string", [(k, "u", f"{k} " * 2000) for k in range(200)]), folder, frame_bytes=20_000)
    tasks = read_bundles(index, folder, frames_at_once=2).select(F.spark_partition_id().alias("task"), "id")
    assert tasks.count() == 200 and tasks.select("task").distinct().count() > 8
