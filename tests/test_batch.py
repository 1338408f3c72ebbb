"""The daily batch end to end, from tables and from files, and stopping at the first failure."""

import os

import pytest
import zstandard
from pyspark.sql import functions as F

from seaway.operators import cleaning
from seaway.plans import batch, ingest, jobs
from seaway.schema import RAW_COLUMNS, STORE_COLUMNS
from seaway.sources.published import published_table
from seaway.sources.tables import read_table

STEPS = ["ingest", "profile", "clean", "store", "cluster", "marts", "export"]


def test_batch_runs_every_step_in_order(spark, tables_tiny):
    log = jobs.run_daily_batch(spark, tables_tiny).collect()
    assert [r.step for r in log] == STEPS
    assert all(r.status == "succeeded" and r.rows >= 0 for r in log)
    exports = [r for r in log if r.step == "export"][0].output
    for mart in ("daily_traffic", "hourly_traffic", "vessel_summary", "geographic_traffic"):
        assert os.path.isdir(os.path.join(exports.replace("file:", ""), mart))


def test_batch_stops_at_first_failure(spark, tables_tiny, tmp_path):
    empty_feed = read_table(spark, tables_tiny, "ais_reports").select(*RAW_COLUMNS).limit(0)
    log = batch.run_daily_batch(
        spark, feed=empty_feed, listing=read_table(spark, tables_tiny, "landing_files"),
        ledger=read_table(spark, tables_tiny, "ingest_ledger"),
        store=read_table(spark, tables_tiny, "position_store").select(*STORE_COLUMNS),
        out_root=str(tmp_path / "batch"), start="2025-05-01", end="2025-05-28",
        run_time="2025-05-29 06:00:00", raise_on_failure=False,
    ).collect()
    assert [r.step for r in log] == ["ingest", "profile", "clean"]
    assert log[-1].status == "failed" and "no raw reports" in log[-1].error


def daily_file(day: int, columns: list[str], n: int = 900) -> str:
    """A made-up daily file: vessels on a line, one invalid position, one copy of a report of the day before."""
    lines = [",".join(columns)]
    for i in range(n):
        sent, date = (7, day - 1) if i == 8 else (i, day)
        row = {c: "" for c in columns} | {
            "mmsi": f"36600{sent % 7:04d}", "base_date_time": f"2025-05-{date:02d} {sent // 60:02d}:{sent % 60:02d}:00",
            "longitude": f"{-95 + i / 10}", "latitude": "91.0" if i == 5 else f"{29 + day / 10}", "sog": f"{i % 20}",
            "cog": f"{i % 360}", "vessel_name": f"ship {day}"}
        lines.append(",".join(row[c] for c in columns))
    return "\n".join(lines) + "\n"


def test_batch_from_files_loads_only_new_days(spark, tmp_path):
    folder, root, columns = tmp_path / "landing", f"{tmp_path}/out", [c for c in RAW_COLUMNS if c != "source_file"]
    folder.mkdir()
    (folder / "ais-2025-05-02.csv").write_text(daily_file(2, columns))
    (folder / "ais-2025-05-03.csv.zst").write_bytes(zstandard.compress(daily_file(3, columns[::-1]).encode()))
    (folder / "ais-2025-05-03.csv").write_text(",".join(columns) + "\n")

    def run(time: str) -> dict:
        return {r["dataset"]: (r["row_count"], r["reports"]) for r in batch.run_folder_batch(spark, str(folder), root, time).collect()}

    first = run("2025-05-04 06:00:00")
    assert first["raw"] == (1800, 1800) and first["cleaned"] == (1797, 1797) and first["daily_traffic"] == (3, 1797)
    again = run("2025-05-04 07:00:00")
    assert again == first
    (folder / "AIS-2025-05-04.CSV").write_text(daily_file(4, columns))
    third = run("2025-05-05 06:00:00")
    assert third["raw"] == (2700, 2700) and third["cleaned"] == (2695, 2695)
    ledger = ingest.read_ledger(spark, f"{root}/ledger").where("state = 'committed'")
    assert ledger.count() == 3
    store = published_table(spark, f"{root}/tables", "cleaned")
    assert store.groupBy("mmsi", "base_date_time").count().where("count > 1").isEmpty()
    late = store.where(F.col("base_date_time") == "2025-05-03 00:07:00")
    assert late.first()["vessel_name"] == "SHIP 4"  # the newly loaded copy replaced the stored one
    for mart in ("daily_traffic", "hourly_traffic", "vessel_summary", "geographic_traffic"):
        assert len(list((tmp_path / "out" / "exports" / mart).glob("*.csv"))) == 1


def test_interrupted_load_is_repeated_without_its_leftovers(spark, tables_tiny, tmp_path):
    feed = read_table(spark, tables_tiny, "ais_reports").select(*RAW_COLUMNS)
    listing, raw, path = read_table(spark, tables_tiny, "landing_files"), f"{tmp_path}/raw", f"{tmp_path}/ledger"
    days = ("2025-05-01", "2025-05-28")
    # The load stops when part of its rows are written; a committed write of the same attempt is left behind as well.
    broken = feed.withColumn("mmsi", F.when(F.col("source_file") < "ais-2025-05-20.csv", F.col("mmsi"))
                             .otherwise(F.raise_error(F.lit("feed ends"))))
    with pytest.raises(Exception, match="feed ends"):
        ingest.ingest_new_days(spark, broken, listing, ingest.read_ledger(spark, path), raw, path, *days)
    states = {r["state"]: r["n"] for r in ingest.read_ledger(spark, path).groupBy("state").agg(F.count("*").alias("n")).collect()}
    assert set(states) == {"started", "failed"}
    failed = ingest.resume_interrupted_ingest(ingest.read_ledger(spark, path))
    assert {(r["attempts"], r["last_state"]) for r in failed.collect()} == {(1, "failed")}
    attempt = ingest.read_ledger(spark, path).where("state = 'failed'").first()
    (feed.limit(50).withColumn("file_date", F.lit(attempt["file_name"][4:14]).cast("date")).withColumn("run_id", F.lit(attempt["run_id"]))
     .write.mode("append").partitionBy("file_date", "run_id").parquet(raw))
    loaded = ingest.ingest_new_days(spark, feed, listing, ingest.read_ledger(spark, path), raw, path, *days)
    rows = ingest.loaded_reports(spark, raw, path)
    assert rows.count() == loaded.agg(F.sum("rows_loaded")).first()[0] > 0
    assert ingest.resume_interrupted_ingest(ingest.read_ledger(spark, path)).isEmpty()
    assert cleaning.clean_reports(rows).count() > 0
