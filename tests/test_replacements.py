"""Number parsing, CSV text, cell counts and the choice between copies of a daily file."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from seaway.functions.parsing import to_double
from seaway.plans import ingest, jobs
from seaway.sources.published import name_tables, publish_table, publish_tables, published_table
from seaway.sources.sinks import write_csv


def test_only_decimal_text_reads_as_a_number(spark):
    texts = ["1.5", " -2 ", ".5", "3.", "1e3", "5d", "5f", "0x1p3", "Infinity", "nan", "--", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(to_double("t")).collect()] == [1.5, -2.0, 0.5, 3.0, 1000.0] + [None] * 8
    assert spark.range(1).select(F.isnan(to_double(F.lit("NaN")))).first()[0]


def test_csv_keeps_spaces_and_quotes(spark, tmp_path):
    rows = [(" a ", 'say "x", y'), ("b", " ")]
    write_csv(spark.createDataFrame(rows, "a string, b string"), f"{tmp_path}/out", single=True)
    back = spark.read.option("header", True).option("escape", '"').csv(f"{tmp_path}/out")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_cells_count_their_vessels(spark, tables_sf001):
    cells = jobs.geographic_traffic(spark, tables_sf001)
    assert cells.exceptAll(jobs.geographic_traffic_exact(spark, tables_sf001)).isEmpty()


def test_compressed_original_is_preferred(spark, tables_sf001):
    listing = spark.read.parquet(f"{tables_sf001}/landing_files.parquet")
    days = spark.createDataFrame([(dt.date(2025, 5, 29),)], "file_date date")
    assert ingest.planned_paths(listing, days).first()["path"].endswith(".zst")


def test_load_counts_only_its_own_rows(spark, tables_sf001, tmp_path):
    listing, ledger = (spark.read.parquet(f"{tables_sf001}/{t}.parquet") for t in ("landing_files", "ingest_ledger"))
    feed = spark.read.parquet(f"{tables_sf001}/ais_reports.parquet")
    loads = [ingest.ingest_new_days(spark, df, listing, ledger, f"{tmp_path}/raw", f"{tmp_path}/ledger", "2025-05-01", "2025-05-28")
             for df in (feed, feed.limit(0))]
    assert loads[0].agg(F.sum("rows_loaded")).first()[0] > 0 == loads[1].agg(F.sum("rows_loaded")).first()[0]


def test_failed_replacement_keeps_the_earlier_table(spark, tmp_path):
    root = f"{tmp_path}/tables"
    assert published_table(spark, root, "numbers") is None
    publish_table(spark.range(10), root, "numbers")
    name_tables(spark, root)
    fails = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("no more"))).alias("id"))
    with pytest.raises(Exception, match="no more"):
        publish_tables(spark, root, {"letters": spark.range(3), "numbers": fails})
    assert published_table(spark, root, "numbers").count() == 10 and published_table(spark, root, "letters") is None
    publish_table(published_table(spark, root, "numbers").where("id < 4").withColumn("half", F.col("id") / 2), root, "numbers")
    assert spark.newSession().table("numbers").count() == 10  # a name moves when it is told to
    name_tables(spark, root)
    assert spark.newSession().table("numbers").columns == ["id", "half"] and spark.newSession().table("numbers").count() == 4


def test_later_applications_find_published_tables(spark, tmp_path):
    publish_table(spark.range(7), f"{tmp_path}/tables", "seven")
    program = ("from pyspark.sql import SparkSession\nfrom seaway.sources.published import name_tables\n"
               "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
               f"name_tables(spark, '{tmp_path}/tables')\nprint('rows', spark.sql('SELECT count(*) FROM seven').first()[0])")
    out = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, cwd=tmp_path, timeout=300,
                         env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert "rows 7" in out.stdout, out.stderr[-2000:]
