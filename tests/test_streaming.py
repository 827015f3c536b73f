"""Streaming maintainers end equal to their batch results, across stops, restarts and replays."""

import datetime as dt

from conftest import BASE_LINES, make_lookup, raw_rows
from tillroll.operators import audit, marts, star
from tillroll.schemas import RAW_SCHEMA, WORKBOOK_SCHEMA
from tillroll.streaming import landed_stream, workbook_stream


def _loads(spark, landing_dir, lines_by_load):
    """Write each load as its own Parquet file in the landing folder."""
    for i, (stamp, lines) in enumerate(lines_by_load):
        spark.createDataFrame(raw_rows(lines, stamp), RAW_SCHEMA).coalesce(1).write.parquet(f"{landing_dir}/load-{i:03d}")


LOADS = [
    (dt.datetime(2010, 1, 5), BASE_LINES[:4]),
    (dt.datetime(2010, 1, 6), BASE_LINES[4:6] + [("1001", "20", "LAMP", 1, "2010-01-06 09:00:00", "10.00", 11, "United Kingdom")]),
    (dt.datetime(2010, 2, 4), BASE_LINES[6:]),
]


def _all_raw(spark):
    rows = []
    for stamp, lines in LOADS:
        rows += raw_rows(lines, stamp)
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _stream(spark, landing_dir):
    return landed_stream.read_stream(spark, landing_dir, RAW_SCHEMA, "*.parquet", max_files_per_trigger=1)


def test_stream_fact_survives_restart(spark, scratch):
    lookup = make_lookup(spark)
    landing_dir = f"{scratch}/landing"
    # Only the first two loads have landed when the job first runs.
    _loads(spark, landing_dir, LOADS[:2])
    landed_stream.stream_fact(_stream(spark, landing_dir + "/*"), lookup, f"{scratch}/t", f"{scratch}/cp").collect()
    # The third load lands; the job is started again on the same checkpoint.
    spark.createDataFrame(raw_rows(LOADS[2][1], LOADS[2][0]), RAW_SCHEMA).coalesce(1).write.parquet(f"{landing_dir}/load-002")
    final = landed_stream.stream_fact(_stream(spark, landing_dir + "/*"), lookup, f"{scratch}/t", f"{scratch}/cp")
    expected = star.fct_invoice_lines(star.stg_invoices(_all_raw(spark)), lookup)
    assert sorted(final.collect()) == sorted(expected.collect())
    assert final.where("invoice_id = '1001'").count() == 4  # numbered as a whole across batches


def test_stream_daily_mart_and_audit(spark, scratch):
    lookup = make_lookup(spark)
    landing_dir = f"{scratch}/landing"
    _loads(spark, landing_dir, LOADS)
    raw = _all_raw(spark)
    mart = landed_stream.stream_revenue_daily(_stream(spark, landing_dir + "/*"), lookup, f"{scratch}/m", f"{scratch}/cpm")
    expected = marts.mart_revenue_daily(star.classify_lines(star.stg_invoices(raw), lookup))
    assert sorted(mart.collect()) == sorted(expected.select(*mart.columns).collect())
    got = landed_stream.stream_load_audit(_stream(spark, landing_dir + "/*"), f"{scratch}/a", f"{scratch}/cpa")
    assert sorted(got.collect()) == sorted(audit.load_audit(raw).select(*got.columns).collect())


def test_daily_mart_survives_restarts_and_replays(spark, scratch):
    lookup = make_lookup(spark)
    landing_dir, target = f"{scratch}/landing", f"{scratch}/m"
    _loads(spark, landing_dir, LOADS[:2])
    landed_stream.stream_revenue_daily(_stream(spark, landing_dir + "/*"), lookup, target, f"{scratch}/cp").collect()
    spark.createDataFrame(raw_rows(LOADS[2][1], LOADS[2][0]), RAW_SCHEMA).coalesce(1).write.parquet(f"{landing_dir}/load-002")
    mart = landed_stream.stream_revenue_daily(_stream(spark, landing_dir + "/*"), lookup, target, f"{scratch}/cp")
    expected = sorted(marts.mart_revenue_daily(star.classify_lines(star.stg_invoices(_all_raw(spark)), lookup)).collect())
    assert sorted(mart.collect()) == expected
    # Without its progress the stream processes every batch a second time, under the same numbers.
    again = landed_stream.stream_revenue_daily(_stream(spark, landing_dir + "/*"), lookup, target, f"{scratch}/cp-new")
    assert sorted(again.collect()) == expected


def test_replayed_batch_changes_nothing(spark, scratch):
    lookup = make_lookup(spark)
    landing_dir = f"{scratch}/landing"
    _loads(spark, landing_dir, LOADS)
    first = landed_stream.stream_fact(_stream(spark, landing_dir + "/*"), lookup, f"{scratch}/t", f"{scratch}/cp").collect()
    # Processing a batch a second time (as after a crash before the checkpoint commit).
    table = landed_stream.FactTable(spark, f"{scratch}/t/fact")
    landed = landed_stream.LandedBatches(spark, f"{scratch}/t/landed", landed_stream._event_month())
    rows = landed.write(spark.createDataFrame(raw_rows(LOADS[1][1], LOADS[1][0]), RAW_SCHEMA), 1)
    staged = table.stage_touched(landed.read(), lookup, rows.drop("invoice_yyyymm"), table.mark())
    table.apply(staged)
    table.commit(staged)
    assert sorted(table.read().collect()) == sorted(first)


def test_workbook_stream_stamps_rise_and_rows_land_once(spark, scratch):
    landing_dir = f"{scratch}/sheets"
    rows = [
        ("Y2009-2010", i, f"{1000 + i}", "20", None, 1, dt.datetime(2010, 1, 4, 9), 1.5, 11.0, "UK")
        for i in range(2, 8)
    ] + [("Y2009-2010", 9, None, None, None, None, None, None, None, None)]
    for part in range(3):
        spark.createDataFrame(rows[part::3], WORKBOOK_SCHEMA).coalesce(1).write.parquet(f"{landing_dir}/part-{part}")
    stream = landed_stream.read_stream(spark, landing_dir + "/*", WORKBOOK_SCHEMA, "*.parquet", max_files_per_trigger=1)
    fixed = dt.datetime(2011, 12, 10, 6, 0, 0)
    out = workbook_stream.stream_raw_ingest(stream, f"{scratch}/t", f"{scratch}/cp", clock=lambda: fixed).collect()
    assert sorted(r.sheet_row for r in out) == [2, 3, 4, 5, 6, 7]
    stamps = sorted({r._loaded_at for r in out})
    assert len(stamps) == 3 and stamps[0] == fixed and stamps[1] > stamps[0]
    assert spark.read.parquet(f"{scratch}/t/quarantine").count() == 1
