"""The archive stream: batches in any order, a stop and restart, and the same result as the batch report."""

from __future__ import annotations

import pyarrow.parquet as pq

from firmstat.plans import jobs
from firmstat.sources import staging as stg
from firmstat.sources.layouts import LINE_LOADED_ARCHIVES
from firmstat.streaming.archive_stream import read_stream_report, start_archive_stream


def test_stream_resumes_without_repeats(spark, tmp_path, sf0001):
    listing = pq.read_table(f"{sf0001}/landed_files.parquet")
    feed = tmp_path / "feed"
    feed.mkdir()
    order = sorted(range(listing.num_rows), key=lambda i: listing.column("path")[i].as_py()[::-1])
    chunks = [order[i::4] for i in range(4)]
    warehouse = str(tmp_path / "w")
    checkpoint = str(tmp_path / "ckpt")
    lines = spark.read.parquet(f"{sf0001}/source_lines.parquet")

    def run():
        query = start_archive_stream(spark, str(feed), lines, warehouse, checkpoint, files_per_batch=1)
        query.awaitTermination()

    # First half of the listing arrives, the stream stops, the rest arrives, it restarts.
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(listing.take(chunk), feed / f"part-{i}.parquet")
    run()
    for i, chunk in enumerate(chunks[2:], start=2):
        pq.write_table(listing.take(chunk), feed / f"part-{i}.parquet")
    # One listing file repeats rows already seen.
    pq.write_table(listing.take(chunks[0]), feed / "part-again.parquet")
    run()

    got = sorted(tuple(r) for r in read_stream_report(spark, warehouse).collect())
    landed = spark.read.parquet(f"{sf0001}/landed_files.parquet")
    expected = []
    for snapshot in ("2026-05-10", "2026-06-14", "2026-07-12"):
        report = stg.load_report(landed, lines, snapshot, LINE_LOADED_ARCHIVES)
        expected += [(snapshot, *tuple(r)) for r in report.collect()]
    assert got == sorted(expected)
    keys = [(r[0], r[1]) for r in got]
    assert len(keys) == len(set(keys))
    staged = spark.read.parquet(f"{warehouse}/stream/staging/partners")
    loaded_rows = sum(r[4] for r in got if r[2] == "partners" and r[3] == "loaded")
    assert staged.count() == loaded_rows


def test_stream_job_on_table_folder(spark, sf0001):
    out = jobs.archive_stream_ingest(spark, sf0001)
    assert out.columns == ["snapshot", "archive", "table_name", "outcome", "rows", "error"]
    assert {r.snapshot for r in out.collect()} == {"2026-05-10", "2026-06-14", "2026-07-12"}
