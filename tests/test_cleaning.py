"""Edge rows of validation, normalisation and de-duplication, and cleaning laws."""

from pyspark.sql import functions as F

from seaway.operators import audit, cleaning
from seaway.plans import jobs
from seaway.schema import CLEANED_COLUMNS, RAW_COLUMNS
from seaway.sources.tables import read_table

# Made-up report rows for the tests; every field is text, as a daily file holds it.
BASE = dict(mmsi="366000001", base_date_time="2025-05-01 10:00:00", longitude="-95.1", latitude="29.7",
            sog="5.0", cog="90.0", heading="90", vessel_name="Sea Star", imo="IMO9000001",
            call_sign="wd1001", vessel_type="70", status="0", length="100", width="20", draft="5.5",
            cargo="70", transceiver="A", source_file="ais-2025-05-01.csv")


def raw_frame(spark, rows):
    data = [tuple({**BASE, **r}.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def kept(spark, **change) -> bool:
    return cleaning.clean_reports(raw_frame(spark, [change])).count() == 1


def test_position_bounds(spark):
    assert kept(spark, latitude="90", longitude="180")
    assert kept(spark, latitude="-90.0", longitude="-180")
    for lat, lon in [("90.5", "0"), ("91", "0"), ("0", "181.0"), ("0", "-180.5"), (None, "0"),
                     ("0", None), ("NaN", "0"), ("--", "0"), ("91.0", "0")]:
        assert not kept(spark, latitude=lat, longitude=lon), (lat, lon)


def test_speed_bounds(spark):
    for sog in ["0", "102.2", None, "--", " 7.5 "]:
        assert kept(spark, sog=sog), sog
    for sog in ["102.3", "-0.1", "NaN", "500"]:
        assert not kept(spark, sog=sog), sog


def test_mmsi_length(spark):
    for m in ["003669999", "ABCDEFGHI", "111111111"]:
        assert kept(spark, mmsi=m), m
    for m in ["36600000", "3660000001", None, " 36600000"[:8]]:
        assert not kept(spark, mmsi=m), m


def test_values_after_cleaning(spark):
    rows = [
        dict(mmsi="366000010", status=None, vessel_name=" sea star ", call_sign="  "),
        dict(mmsi="366000011", status="x", vessel_name=None, call_sign="\tab "),
        dict(mmsi="366000012", vessel_name="sjø", base_date_time="2025-05-01T10:00:00"),
        dict(mmsi="366000013", base_date_time="junk", vessel_type="5.0"),
    ]
    out = {r.mmsi: r for r in cleaning.clean_reports(raw_frame(spark, rows)).collect()}
    assert out["366000010"].status == -1 and out["366000010"].vessel_name == "SEA STAR"
    assert out["366000010"].call_sign == ""
    assert out["366000011"].status == -1 and out["366000011"].vessel_name is None
    assert out["366000011"].call_sign == "\tAB"
    assert out["366000012"].vessel_name == "SJØ"
    assert str(out["366000012"].base_date_time_ts) == "2025-05-01 10:00:00"
    assert out["366000013"].base_date_time_ts is None and out["366000013"].vessel_type is None


def test_report_time_forms(spark):
    texts = ["2025-05-01 10:00:00", "2025-05-01T10:00:00", " 2025-05-01 10:00:00 ", "2025-05-32 10:00:00",
             "n/a", "2025-05-01", "2025/05/01 10:00:00", "2025-05-01 10:00:00.5", None]
    df = raw_frame(spark, [dict(base_date_time=t) for t in texts])
    got = [r.base_date_time_ts for r in cleaning.with_report_time(df).collect()]
    assert [str(g) if g else None for g in got] == ["2025-05-01 10:00:00"] * 3 + [None] * 6


def test_survivor_is_first_by_order(spark):
    rows = [
        dict(sog="9.0", source_file="ais-2025-05-01.csv"),
        dict(sog="3.0", source_file="ais-2025-05-02.csv"),
        dict(sog=None, source_file="ais-2025-05-01.csv"),
        dict(sog="3.0", source_file="ais-2025-05-01.csv"),
        dict(sog="1.0", latitude="95", source_file="ais-2025-05-01.csv"),
    ]
    out = cleaning.clean_reports(raw_frame(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].sog == 3.0 and out[0].source_file == "ais-2025-05-01.csv"


def test_null_times_share_a_key(spark):
    rows = [dict(base_date_time=None, sog="2.0"), dict(base_date_time=None, sog="1.0")]
    out = cleaning.clean_reports(raw_frame(spark, rows)).collect()
    assert len(out) == 1 and out[0].sog == 1.0


def test_nan_sorts_above_numbers(spark):
    rows = [dict(cog="NaN"), dict(cog="359.0"), dict(cog=None)]
    out = cleaning.clean_reports(raw_frame(spark, rows)).collect()
    assert out[0].cog == 359.0


def test_per_file_keeps_copies_in_other_files(spark):
    rows = [dict(source_file="ais-2025-05-01.csv"), dict(source_file="ais-2025-05-02.csv"),
            dict(source_file="ais-2025-05-02.csv", sog="1.0")]
    out = cleaning.dedupe_reports_per_file(raw_frame(spark, rows)).collect()
    assert sorted((r.source_file, r.sog) for r in out) == [("ais-2025-05-01.csv", 5.0),
                                                          ("ais-2025-05-02.csv", 1.0)]


def test_cleaning_is_idempotent(spark, tables_tiny):
    once = jobs.clean_reports(spark, tables_tiny)
    as_text = once.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])
    twice = cleaning.clean_reports(as_text)
    once = once.select(*CLEANED_COLUMNS)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_dedupe_of_dedupe(spark, tables_tiny):
    once = jobs.dedupe_reports(spark, tables_tiny)
    twice = cleaning.dedupe_reports(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_quarantine_plus_passing_is_input(spark, tables_sf001):
    raw = read_table(spark, tables_sf001, "ais_reports").select(*RAW_COLUMNS)
    rejected = cleaning.quarantine_rejected_reports(raw).drop("reject_reason")
    passing = raw.where(cleaning.reject_reason(raw).isNull())
    assert rejected.unionByName(passing).exceptAll(raw).count() == 0
    assert rejected.count() + passing.count() == raw.count()


def test_audit_totals(spark, tables_sf001):
    raw = read_table(spark, tables_sf001, "ais_reports").select(*RAW_COLUMNS)
    cleaned = cleaning.clean_reports(raw)
    per_file = audit.cleaning_audit_by_file(raw, cleaned).agg(F.sum("rows_before"), F.sum("rows_after")).first()
    assert per_file[0] == raw.count() and per_file[1] == cleaned.count()
    total = audit.cleaning_audit_total(raw, cleaned).first()
    assert total.rows_removed == raw.count() - cleaned.count()
    assert abs(total.pct_removed - 100.0 * total.rows_removed / total.rows_before) <= 0.005


def test_audit_of_empty_input(spark):
    empty = raw_frame(spark, [{}]).limit(0)
    total = audit.cleaning_audit_total(empty, cleaning.clean_reports(empty)).first()
    assert total.rows_before == 0 and total.pct_removed is None


def test_clean_job_fails_on_empty_feed(spark, tmp_path):
    empty = raw_frame(spark, [{}]).limit(0)
    try:
        jobs.publish_cleaned(spark, empty, str(tmp_path / "out"))
    except ValueError:
        return
    raise AssertionError("an empty feed must fail")


def test_cleaning_does_not_depend_on_partitioning(spark, tables_tiny):
    raw = read_table(spark, tables_tiny, "ais_reports").select(*RAW_COLUMNS)
    a = cleaning.clean_reports(raw)
    b = cleaning.clean_reports(raw.repartition(13, "vessel_name"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
