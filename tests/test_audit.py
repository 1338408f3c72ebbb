"""Audits on made-up rows: late reports per file and conflicting duplicate keys."""

import datetime as dt

from seaway.operators import audit
from seaway.schema import STORE_COLUMNS, store_schema

from .test_cleaning import raw_frame


def test_late_reports_by_file(spark):
    rows = [
        dict(source_file="AIS-2025-05-09.CSV", base_date_time="2025-05-09 01:00:00"),
        dict(source_file="AIS-2025-05-09.CSV", base_date_time="2025-05-07 23:59:59"),
        dict(source_file="AIS-2025-05-09.CSV", base_date_time="2025-05-06T00:00:00"),
        dict(source_file="AIS-2025-05-09.CSV", base_date_time="n/a"),
        dict(source_file="ais-2025-05-10.csv", base_date_time="2025-05-11 00:00:00"),
    ]
    got = {r.source_file: r for r in audit.late_reports_by_file(raw_frame(spark, rows)).collect()}
    a = got["AIS-2025-05-09.CSV"]
    assert (str(a.file_date), a.late_rows, a.max_days_late, a.unparsed_rows) == ("2025-05-09", 2, 3, 1)
    b = got["ais-2025-05-10.csv"]
    assert (b.late_rows, b.max_days_late, b.unparsed_rows) == (0, None, 0)


def test_duplicate_keys_and_conflicts(spark):
    base = {c: None for c in STORE_COLUMNS}
    base.update(mmsi="366000001", base_date_time="2025-05-01 10:00:00", longitude=-95.0, latitude=29.0,
                heading=float("nan"), status=0, source_file="ais-2025-05-01.csv",
                base_date_time_ts=dt.datetime(2025, 5, 1, 10), loaded_at=dt.datetime(2025, 5, 2))
    rows = [
        base,
        dict(base, source_file="ais-2025-05-02.csv", loaded_at=dt.datetime(2025, 5, 3)),
        dict(base, mmsi="366000002"),
        dict(base, mmsi="366000002", sog=3.0),
        dict(base, mmsi="366000003"),
        dict(base, mmsi="366000004", base_date_time=None, base_date_time_ts=None),
        dict(base, mmsi="366000004", base_date_time=None, base_date_time_ts=None, heading=1.0),
    ]
    df = spark.createDataFrame([tuple(r[c] for c in STORE_COLUMNS) for r in rows], store_schema())
    got = {r.mmsi: (r.copies, r.files, r.conflicting) for r in audit.duplicate_key_report(df).collect()}
    assert got == {"366000001": (2, 2, False), "366000002": (2, 1, True), "366000004": (2, 1, True)}
