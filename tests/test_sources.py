"""Reading daily CSV files: compressed, upper-case, reordered, nested and header-only files."""

import zstandard

from seaway.sources import feed
from seaway.schema import FEED_FIELDS

HEADER = ",".join(FEED_FIELDS)


def line(mmsi, name="Sea Star", sog="5.0"):
    values = dict(mmsi=mmsi, base_date_time="2025-05-01 10:00:00", longitude="-95.1", latitude="29.7",
                  sog=sog, cog="90.0", heading="90", vessel_name=name, imo="", call_sign="wd1",
                  vessel_type="70", status="", length="100", width="20", draft="5.5", cargo="70",
                  transceiver="A")
    return ",".join(values[c] for c in FEED_FIELDS)


def test_scan_reads_only_daily_csv_files(spark, tmp_path):
    # Made-up daily files in a landing folder.
    land = tmp_path / "landing"
    (land / "processed").mkdir(parents=True)
    (land / "ais-2025-05-01.csv").write_text(HEADER + "\n" + line("366000001") + "\n")
    (land / "AIS-2025-05-02.CSV").write_text(HEADER + "\n" + line("366000002") + "\n")
    (land / "ais-2025-05-03.csv").write_text(HEADER + "\n")
    (land / "README.txt").write_text("not data\n")
    (land / "processed" / "ais-2025-05-01.csv").write_text(HEADER + "\n" + line("999999999") + "\n")
    rows = feed.scan_directory(spark, str(land)).collect()
    assert sorted((r.mmsi, r.source_file) for r in rows) == [
        ("366000001", "ais-2025-05-01.csv"), ("366000002", "AIS-2025-05-02.CSV")]
    assert rows[0].imo is None


def test_compressed_file(spark, tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    text = (HEADER + "\n" + line("366000003", sog="7.5") + "\n").encode()
    (land / "ais-2025-05-04.csv.zst").write_bytes(zstandard.ZstdCompressor().compress(text))
    got = feed.read_typed_csv(spark, str(land / "ais-2025-05-04.csv.zst")).collect()
    assert len(got) == 1 and got[0].sog == 7.5 and got[0].source_file == "ais-2025-05-04.csv.zst"


def test_reordered_header_binds_by_name(spark, tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    values = line("366000004").split(",")[::-1]
    (land / "ais-2025-05-05.csv").write_text(",".join(FEED_FIELDS[::-1]) + "\n" + ",".join(values) + "\n")
    got = feed.read_typed_csv(spark, str(land / "ais-2025-05-05.csv")).first()
    assert got.mmsi == "366000004" and got.longitude == -95.1 and got.vessel_name == "Sea Star"


def test_every_file_binds_its_own_header(spark, tmp_path):
    # Made-up files: usual order, reversed order in upper case with an unknown and without the last column, an empty one.
    land = tmp_path / "landing"
    land.mkdir()
    (land / "ais-2025-05-01.csv").write_text(HEADER + "\n" + line("366000001", name='" ""Sea"", Star "') + "\n\n")
    values = line("366000004").split(",")[:-1][::-1]
    (land / "ais-2025-05-05.csv").write_text(
        ",".join(["extra", *FEED_FIELDS[:-1][::-1]]).upper() + "\n" + ",".join(["x", *values]) + "\n")
    (land / "ais-2025-05-06.csv").write_text("")
    rows = {r.mmsi: r for r in feed.scan_directory(spark, str(land)).collect()}
    assert set(rows) == {"366000001", "366000004"}
    assert rows["366000001"].vessel_name == ' "Sea", Star ' and rows["366000001"].transceiver == "A"
    assert rows["366000004"].longitude == "-95.1" and rows["366000004"].transceiver is None and rows["366000004"].imo is None
