"""Stream jobs over made-up daily files: same results as the batch jobs, across restarts."""

import os
import shutil

from pyspark.sql import functions as F

from seaway.operators import cleaning, traffic
from seaway.schema import CLEANED_COLUMNS, RAW_COLUMNS
from seaway.streaming import jobs as S

from .test_cleaning import raw_frame

# Made-up reports: copies across files, a late copy that sorts first, a very late report,
# an unreadable time and an invalid row.
FILES = [
    ("ais-2025-05-01.csv", [
        dict(mmsi="366000001", base_date_time="2025-05-01 10:00:00", sog="5.0"),
        dict(mmsi="366000002", base_date_time="2025-05-01 11:30:00", sog="7.0"),
        dict(mmsi="366000003", base_date_time="n/a", sog="1.0"),
    ]),
    ("ais-2025-05-02.csv", [
        dict(mmsi="366000001", base_date_time="2025-05-01 10:00:00", sog="2.0"),
        dict(mmsi="366000001", base_date_time="2025-05-02 09:00:00", sog="6.0"),
        dict(mmsi="366000002", base_date_time="2025-05-02 23:10:00", sog="103.0"),
    ]),
    ("ais-2025-05-03.csv", [
        dict(mmsi="366000002", base_date_time="2025-05-01 12:00:00", sog="4.0"),
        dict(mmsi="366000004", base_date_time="2025-05-03 08:00:00", sog="3.0"),
        dict(mmsi="366000001", base_date_time="2025-05-02 09:00:00", sog="6.0", longitude="-96.0"),
    ]),
    ("ais-2025-05-04.csv", [
        dict(mmsi="366000005", base_date_time="2025-05-01 13:00:00", sog="3.0"),
        dict(mmsi="366000005", base_date_time="2025-05-02 20:00:00", sog="3.0"),
    ]),
]


def land(spark, tmp_path, starter):
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    landing.mkdir()
    folders = []
    for i, (name, rows) in enumerate(FILES):
        path = staged / str(i)
        raw_frame(spark, [dict(r, source_file=name) for r in rows]).coalesce(1).write.parquet(str(path))
        folders.append(path)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    query = starter(str(landing), out, ck)
    for i, folder in enumerate(folders):
        for part in sorted(folder.glob("*.parquet")):
            shutil.copy(part, landing / f"{i:03d}-{part.name}")
        query.processAllAvailable()
        if i == 1:
            query.stop()
            query = starter(str(landing), out, ck)
    query.processAllAvailable()
    query.stop()
    return out


def all_raw(spark):
    return raw_frame(spark, [dict(r, source_file=n) for n, rows in FILES for r in rows])


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_lands_each_row_once(spark, tmp_path):
    out = land(spark, tmp_path, lambda l, o, c: S.start_raw_ingest(spark, l, o, c, fmt="parquet",
                                                                    available_now=False))
    assert same(spark.read.parquet(out).select(*RAW_COLUMNS), all_raw(spark))
    assert sorted(os.listdir(out))[0] == "_spark_metadata"


def test_streaming_clean_equals_batch(spark, tmp_path):
    out = land(spark, tmp_path, lambda l, o, c: S.start_clean_stream(
        spark, l, f"{o}/cleaned", c, fmt="parquet", daily_mart=f"{o}/daily", available_now=False))
    batch = cleaning.clean_reports(all_raw(spark))
    assert same(S.read_cleaned(spark, f"{out}/cleaned"), batch.select(*CLEANED_COLUMNS))
    mart = S.read_daily_mart(spark, f"{out}/daily")
    assert same(mart, traffic.daily_traffic(batch, exact=True))


def test_table_state_clean_equals_batch(spark, tmp_path):
    out = land(spark, tmp_path, lambda l, o, c: S.start_clean_stream(
        spark, l, f"{o}/cleaned", c, fmt="parquet", daily_mart=f"{o}/daily", available_now=False,
        state="table"))
    batch = cleaning.clean_reports(all_raw(spark))
    assert same(S.read_cleaned(spark, f"{out}/cleaned"), batch.select(*CLEANED_COLUMNS))
    assert same(S.read_daily_mart(spark, f"{out}/daily"), traffic.daily_traffic(batch, exact=True))


def test_latest_position_never_goes_back(spark, tmp_path):
    out = land(spark, tmp_path, lambda l, o, c: S.start_latest_position_stream(
        spark, l, o, c, fmt="parquet", available_now=False))
    got = {r.mmsi: r for r in S.read_latest_positions(spark, out).collect()}
    assert str(got["366000002"].base_date_time_ts) == "2025-05-01 12:00:00"
    assert got["366000001"].longitude == -96.0 and "366000003" not in got


def test_late_reports_dropped_by_watermark(spark, tmp_path):
    out = land(spark, tmp_path, lambda l, o, c: S.start_cell_hourly_stream(
        spark, l, o, c, fmt="parquet", available_now=False))
    got = S.read_cell_hourly(spark, out)
    hours = {str(r.window_start): r.reports for r in got.collect()}
    # After the second file the newest report is 2025-05-02 09:00, so the watermark is
    # 2025-05-01 09:00; the 12:00 report of the third file still counts, nothing is dropped.
    assert hours["2025-05-01 12:00:00"] == 1 and hours["2025-05-01 10:00:00"] == 2
    # After the third file the watermark is 2025-05-02 08:00: the fourth file's 13:00 report of
    # 2025-05-01 is dropped and its 20:00 report of 2025-05-02 counts.
    assert "2025-05-01 13:00:00" not in hours and hours["2025-05-02 20:00:00"] == 1
    assert got.agg(F.sum("reports")).first()[0] == 8


def test_hourly_cells_take_one_batch_for_each_file(spark, tmp_path):
    out = land(spark, tmp_path, lambda l, o, c: S.start_cell_hourly_stream(
        spark, l, o, c, fmt="parquet", available_now=False))
    assert len([p for p in (tmp_path / "ck" / "commits").iterdir() if p.name.isdigit()]) == len(FILES)
    assert S.read_cell_hourly(spark, out).agg(F.sum("reports")).first()[0] == 8


def test_scheduled_runs_over_csv_files(spark, tmp_path):
    from .test_sources import HEADER, line
    # Made-up daily CSV files landing between scheduled runs.
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ck = str(tmp_path / "raw"), str(tmp_path / "ck")
    files = [("ais-2025-05-01.csv", ["366000001", "366000002"]), ("AIS-2025-05-02.CSV", ["366000003"])]
    for name, ids in files:
        (landing / name).write_text(HEADER + "\n" + "\n".join(line(i) for i in ids) + "\n")
        S.start_raw_ingest(spark, str(landing), out, ck).awaitTermination()
    S.start_raw_ingest(spark, str(landing), out, ck).awaitTermination()
    got = sorted((r.mmsi, r.source_file) for r in spark.read.parquet(out).collect())
    assert got == [("366000001", "ais-2025-05-01.csv"), ("366000002", "ais-2025-05-01.csv"),
                   ("366000003", "AIS-2025-05-02.CSV")]
    cleaned_out = str(tmp_path / "cleaned")
    S.start_clean_stream(spark, str(landing), cleaned_out, str(tmp_path / "ck2")).awaitTermination()
    assert S.read_cleaned(spark, cleaned_out).count() == 3


def test_reports_without_a_day_survive_later_merges(spark, tmp_path):
    texts = [None, "", "2025-05-01 10:00:00"]
    for state in ("checkpoint", "table"):
        landing, out = tmp_path / state, f"{tmp_path}/out-{state}"
        for i, text in enumerate(texts):
            row = dict(mmsi=f"36600000{i}", base_date_time=text, source_file=f"{i}.csv")
            raw_frame(spark, [row]).coalesce(1).write.mode("append").parquet(str(landing))
            S.start_clean_stream(spark, str(landing), out, f"{out}-ck", fmt="parquet", state=state).awaitTermination()
        assert {r["base_date_time"] for r in S.read_cleaned(spark, out).collect()} == set(texts)


def test_daily_mart_replaces_changed_days_alone(spark, tmp_path):
    cleaned, mart = str(tmp_path / "cleaned"), str(tmp_path / "mart")
    S.replace_partitions(spark, spark.createDataFrame([(5, 2, 1.0, "2025-05-01"), (7, 3, 2.0, "2025-05-02")], S.daily_mart_schema()),
                         mart, S.daily_mart_schema(), "date")
    report = cleaning.clean_reports(raw_frame(spark, [dict(FILES[0][1][0], source_file=FILES[0][0])]))
    S.replace_partitions(spark, report.withColumn(S.DAY_PARTITION, F.lit("2025-05-01")), cleaned, S.cleaned_table_schema(), S.DAY_PARTITION)
    S.refresh_daily_mart(spark, cleaned, mart, ["2025-05-01", None])
    assert [tuple(r) for r in S.read_daily_mart(spark, mart).collect()] == [("2025-05-01", 1, 1, 5.0), ("2025-05-02", 7, 3, 2.0)]


def test_stream_state_follows_the_size_of_the_cluster(spark, tmp_path):
    most = 2 * spark.sparkContext.defaultParallelism
    shuffles = spark.conf.get(S.SHUFFLE_PARTITIONS)
    raw_frame(spark, [dict(FILES[0][1][0], source_file=FILES[0][0])]).write.parquet(str(tmp_path / "landing"))
    spark.conf.set(S.SHUFFLE_PARTITIONS, most + 30)
    try:
        S.start_latest_position_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck"),
                                       fmt="parquet").awaitTermination()
        assert spark.conf.get(S.SHUFFLE_PARTITIONS) == str(most + 30)
    finally:
        spark.conf.set(S.SHUFFLE_PARTITIONS, shuffles)
    assert len([p for p in (tmp_path / "ck" / "state" / "0").iterdir() if p.name.isdigit()]) == most
