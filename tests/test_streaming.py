"""Streams equal their batch twins, also across a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from sparkyard.streaming import logs as stream_logs
from tests.helpers import bag

# Made-up log lines for the tests, malformed ones included.
LINES = [
    'a.example.org - - [01/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 10',
    'b.example.org - - [01/Mar/2024:10:20:00 +0000] "GET /b HTTP/1.1" 404 -',
    "garbage line",
    'c - - [02/Mar/2024:12:00:00 +0000] "GET /c HTTP/1.1" 200 7',
    'd - - [01/Mar/2024:09:00:00 +0000] "GET /late HTTP/1.1" 500 1',
    'e - - [01/Mar/2024:13:00:00 +0000] "GET /ok HTTP/1.1" 200 1',
    "",
    'f - - [03/Mar/2024:14:30:00 +0000] "POST /x HTTP/1.1" 201 3',
    'f - - [03/Mar/2024:14:30:00 +0000] "POST /x HTTP/1.1" 201 3',
    'g - - [02/Mar/2024:14:29:59 +0000] "GET /edge HTTP/1.1" 200 1',
]
FILES = {"f1.log": LINES[0:3], "f2.log": LINES[3:5], "f3.log": LINES[5:7], "f4.log": LINES[7:10]}


def _deliver(folder: str, names, start: int = 1_000_000) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write("".join(line + "\n" for line in FILES[name]))
        os.utime(path, (start + i, start + i))


def _batch_lines(spark):
    rows = [(name, i + 1, line) for name in sorted(FILES) for i, line in enumerate(FILES[name])]
    return spark.createDataFrame(rows, "file_name string, line_no int, value string")


def test_line_stream_reads_every_line_once(spark, work_dir):
    _deliver(f"{work_dir}/in", sorted(FILES))
    lines = stream_logs.log_line_stream(spark, f"{work_dir}/in")
    query = (
        lines.writeStream.format("parquet").option("path", f"{work_dir}/out")
        .option("checkpointLocation", f"{work_dir}/ck").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    got = spark.read.parquet(f"{work_dir}/out").select("file_name", "value").collect()
    assert bag(got) == bag(_batch_lines(spark).select("file_name", "value").collect())


def test_line_numbers_across_file_splits(spark, work_dir):
    # A file larger than one split: every line keeps its number within the file.
    folder = f"{work_dir}/big"
    os.makedirs(folder)
    lines = [f"line {i} " + "x" * (i % 50) for i in range(1, 5001)]
    with open(os.path.join(folder, "big.log"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        raw = spark.read.option("lineSep", "\n").text(folder).select(
            F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"), "value",
        )
        assert raw.rdd.getNumPartitions() > 4
        got = {(r.line_no, r.value) for r in stream_logs.number_file_lines(raw).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(i + 1, text) for i, text in enumerate(lines)}


def test_hourly_counts_drop_late_lines_and_flush_open_hours(spark, work_dir):
    source, out, ck = f"{work_dir}/in", f"{work_dir}/out", f"{work_dir}/ck"
    _deliver(source, ["f1.log", "f2.log"])
    stream_logs.start_hourly_status_counts(spark, source, out, ck).awaitTermination()
    _deliver(source, ["f3.log", "f4.log"], start=2_000_000)
    stream_logs.start_hourly_status_counts(spark, source, out, ck).awaitTermination()
    got = {(r.hour_start.isoformat(), r.status): r.n for r in stream_logs.hourly_status_counts_result(spark, out, ck).collect()}
    # f2 arrives after f1 (latest 03-01 10:20): watermark 02-29 10:20, nothing late.
    # f3 follows f2 (latest 03-02 12:00): watermark 03-01 12:00, so the 13:00 line stays.
    # f4 follows f3 (latest still 03-02 12:00): the 14:29:59 line on 03-02 is kept.
    assert got == {
        ("2024-03-01T10:00:00", 200): 1,
        ("2024-03-01T10:00:00", 404): 1,
        ("2024-03-02T12:00:00", 200): 1,
        ("2024-03-01T09:00:00", 500): 1,
        ("2024-03-01T13:00:00", 200): 1,
        ("2024-03-03T14:00:00", 201): 2,
        ("2024-03-02T14:00:00", 200): 1,
    }


def test_hourly_counts_late_line_below_watermark_is_dropped(spark, work_dir):
    source, out, ck = f"{work_dir}/in", f"{work_dir}/out", f"{work_dir}/ck"
    os.makedirs(source)
    arrivals = [
        ["h - - [05/Mar/2024:12:00:00 +0000] \"GET / HTTP/1.1\" 200 1"],
        ["h - - [04/Mar/2024:11:59:59 +0000] \"GET / HTTP/1.1\" 200 1",
         "h - - [04/Mar/2024:12:00:00 +0000] \"GET / HTTP/1.1\" 200 1"],
    ]
    for i, lines in enumerate(arrivals):
        path = os.path.join(source, f"g{i}.log")
        with open(path, "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    stream_logs.start_hourly_status_counts(spark, source, out, ck).awaitTermination()
    got = {(r.hour_start.isoformat(), r.n) for r in stream_logs.hourly_status_counts_result(spark, out, ck).collect()}
    assert got == {("2024-03-05T12:00:00", 1), ("2024-03-04T12:00:00", 1)}


def test_hourly_counts_keep_one_state_for_a_day_and_status(spark, work_dir):
    source, out, ck = f"{work_dir}/in", f"{work_dir}/out", f"{work_dir}/ck"
    os.makedirs(source)
    # Made-up lines: every hour of two days, then one line that closes all but the last hours.
    days = [f'h - - [{day:02}/Mar/2024:{hour:02}:30:00 +0000] "GET / HTTP/1.1" 200 1' for day in (5, 6) for hour in range(24)]
    for i, lines in enumerate([days, days[:1] + days[-1:], ['h - - [07/Mar/2024:22:10:00 +0000] "GET / HTTP/1.1" 200 1']]):
        path = os.path.join(source, f"d{i}.log")
        with open(path, "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    stream_logs.start_hourly_status_counts(spark, source, out, ck).awaitTermination()
    assert spark.read.format("statestore").load(ck).count() == 2
    closed = [r.hour_start.isoformat() for r in stream_logs.hourly_status_counts_result(spark, out, ck, final=False).collect()]
    assert len(closed) == len(set(closed)) == 46
    got = {r.hour_start.isoformat(): r.n for r in stream_logs.hourly_status_counts_result(spark, out, ck).collect()}
    # The repeated first line is late by the second file; the repeated last one is not.
    want = {f"2024-03-{day:02}T{hour:02}:00:00": 1 for day in (5, 6) for hour in range(24)}
    assert got == want | {"2024-03-06T23:00:00": 2, "2024-03-07T22:00:00": 1}


def test_streams_over_an_empty_folder_give_empty_results(spark, work_dir):
    source = f"{work_dir}/in"
    os.makedirs(source)
    stream_logs.start_hourly_status_counts(spark, source, f"{work_dir}/out", f"{work_dir}/ck").awaitTermination()
    assert stream_logs.hourly_status_counts_result(spark, f"{work_dir}/out", f"{work_dir}/ck").count() == 0
    stream_logs.start_status_counts(spark, source, f"{work_dir}/t", f"{work_dir}/ck2", query_name="empty").awaitTermination()
    assert stream_logs.status_counts_result(spark, f"{work_dir}/t").count() == 0


def test_a_retried_trigger_is_read_once(spark, work_dir):
    rows = spark.createDataFrame([(200, 3), (None, 1)], "status int, n bigint")
    write = stream_logs.write_snapshot(f"{work_dir}/snap")
    write(rows, 0)
    write(rows, 1)
    write(rows, 1)  # the same trigger written again after a failure
    assert bag(stream_logs.latest_snapshot(spark, f"{work_dir}/snap").collect()) == bag(rows.collect())
    for _ in range(2):
        rows.write.parquet(stream_logs.attempt_path(f"{work_dir}/tab", 7))
    read = stream_logs.read_batches(spark, f"{work_dir}/tab", "status int, n bigint")
    assert bag(read.collect()) == bag(rows.collect())
