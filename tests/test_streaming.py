"""Streaming jobs: results equal the batch answer, and a restart on the same
checkpoint after more files arrive neither loses nor double-counts rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from helpers import assert_same, duck, rows_of

from quartermart.streaming import bookings as streams


def _split_table(src: str, table: str, dest: str, parts: int) -> list[str]:
    """Copies of one table as ``parts`` files ordered by arrival time."""
    data = pq.read_table(f"{src}/{table}.parquet").sort_by("extract_ts")
    size = -(-data.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{dest}/{table}-{i:02d}.parquet"
        pq.write_table(data.slice(i * size, size), name)
        names.append(name)
    return names


def test_restart_resumes_exactly(spark, tiny_dir, scratch_dir, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    files = _split_table(tiny_dir, "booking_lines", str(tmp_path), 4)
    con = duck(tiny_dir)
    # First run sees half the files, the restart sees all of them.
    for name in files[:2]:
        (feed / name.rsplit("/", 1)[1]).write_bytes(open(name, "rb").read())
    streams.run_until_drained(streams.start_partner_totals(spark, str(feed), scratch_dir))
    for name in files[2:]:
        (feed / name.rsplit("/", 1)[1]).write_bytes(open(name, "rb").read())
    streams.run_until_drained(streams.start_partner_totals(spark, str(feed), scratch_dir))
    streams.run_until_drained(streams.start_partner_totals(spark, str(feed), scratch_dir))
    totals = streams.latest_versions(spark, f"{scratch_dir}/partner_totals", streams.PARTNER_TOTALS_SCHEMA,
                                     ["fiscal_quarter", "distributor_company_id"])
    assert_same(totals, con, streams.BOOKINGS_STREAM_PARTNER_TOTALS_SQL)


def test_dedup_and_neighbor_flags_over_many_files(spark, tiny_dir, scratch_dir, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    for name in _split_table(tiny_dir, "booking_lines", str(feed), 3):
        assert name
    con = duck(tiny_dir)
    assert_same(streams.bookings_stream_dedup(spark, str(feed), scratch_dir + "/a"), con,
                streams.BOOKINGS_STREAM_DEDUP_SQL)
    clean = spark.read.parquet(f"{scratch_dir}/a/clean_booking_lines")
    assert clean.count() == clean.select("booking_line_id").distinct().count()
    assert_same(streams.booking_neighbor_stream(spark, str(feed), scratch_dir + "/b"), con,
                streams.BOOKING_NEIGHBOR_STREAM_SQL)
    first = rows_of(streams.invoice_stream_quarter_totals(spark, tiny_dir, scratch_dir + "/c"))
    assert first == rows_of(streams.invoice_stream_quarter_totals(spark, tiny_dir, scratch_dir + "/c"))


def test_later_runs_read_one_fold_instead_of_all_batches(spark, tiny_dir, scratch_dir, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    files = _split_table(tiny_dir, "booking_lines", str(tmp_path), 3)
    table, keys = f"{scratch_dir}/partner_totals", ["fiscal_quarter", "distributor_company_id"]
    for name in files:
        (feed / name.rsplit("/", 1)[1]).write_bytes(open(name, "rb").read())
        totals = streams.bookings_stream_partner_totals(spark, str(feed), scratch_dir)
        assert {f.rsplit("/", 3)[1] for f in totals.inputFiles()} == {"partner_totals_folded"}
        assert len({f.rsplit("/", 2)[1] for f in totals.inputFiles()}) == 1
    assert_same(totals, duck(tiny_dir), streams.BOOKINGS_STREAM_PARTNER_TOTALS_SQL)
    # Nothing new arrived: the fold stays as it is.
    again = streams.fold_versions(spark, table, streams.PARTNER_TOTALS_SCHEMA, keys)
    assert sorted(again.inputFiles()) == sorted(totals.inputFiles())


def test_a_fold_that_was_cut_off_is_not_read_and_can_be_repeated(spark, tiny_dir, scratch_dir):
    table, keys = f"{scratch_dir}/partner_totals", ["fiscal_quarter", "distributor_company_id"]
    streams.run_until_drained(streams.start_partner_totals(spark, tiny_dir, scratch_dir))
    latest = streams.latest_versions(spark, table, streams.PARTNER_TOTALS_SCHEMA, keys)
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        latest.limit(3).write.parquet(f"{table}_folded/batch=0")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert not list(Path(f"{table}_folded").rglob("_SUCCESS"))
    con = duck(tiny_dir)
    assert_same(streams.latest_versions(spark, table, streams.PARTNER_TOTALS_SCHEMA, keys), con,
                streams.BOOKINGS_STREAM_PARTNER_TOTALS_SQL)
    assert_same(streams.fold_versions(spark, table, streams.PARTNER_TOTALS_SCHEMA, keys), con,
                streams.BOOKINGS_STREAM_PARTNER_TOTALS_SQL)


def test_near_days_that_arrive_late_in_a_second_run(spark, tiny_dir, scratch_dir, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    for name in reversed(_split_table(tiny_dir, "booking_lines", str(tmp_path), 2)):
        (feed / name.rsplit("/", 1)[1]).write_bytes(open(name, "rb").read())
        flags = streams.booking_neighbor_stream(spark, str(feed), scratch_dir)
    assert_same(flags, duck(tiny_dir), streams.BOOKING_NEIGHBOR_STREAM_SQL)


def test_a_table_without_batches_is_empty(spark, scratch_dir):
    table = f"{scratch_dir}/none"
    assert streams.latest_versions(spark, table, streams.PARTNER_TOTALS_SCHEMA, ["fiscal_quarter"]).isEmpty()
