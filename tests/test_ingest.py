"""Drop-folder loaders on a small folder of made-up drop files with odd lines."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskframe.plans import ingest
from riskframe.sources import dropfiles

HEADER = "order_id,time,info,stationName,type"

# Invented parcel scans for the test: repeated keys within and across files, a quoted
# comma, a doubled quote, the texts None / NULL / [x], a bad time and a six-field line.
FILES = {
    "scan_20240301_0_p000.csv": [
        'AB0000000000001,2024-03-01 10:00:00,"arrived, sorted",S1,',
        'AB0000000000001,2024-03-01 09:00:00,"said ""hi""",,派送',
        "AB0000000000002,2024-03-01 08:00:00,None,S2,",
    ],
    "scan_20240301_1_p000.csv": [
        "AB0000000000001,2024-03-01 10:00:00,corrected,S9,签收",
        "AB0000000000003,2024-03-01 07:00:00,NULL, ,",
    ],
    "scan_20240302_0_p000.csv": [
        "AB0000000000004,2024-03-05T25:61:00,[x],S3,",
        "AB0000000000005,2024-03-02 01:00:00,ok,S4,揽收",
    ],
    "scan_20240302_1_p000.csv": [
        "AB0000000000006,2024-03-02 02:00:00,six,S5,派送,extra",
    ],
    "scan_20240303_0_p000.csv": [],
    "scan_20240301_0_p000.csv.bak": ["ZZ0000000000009,2024-03-01 00:00:00,stray,S0,"],
}


@pytest.fixture(scope="module")
def drop_folder():
    folder = tempfile.mkdtemp(prefix="drops-")
    for name, lines in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("﻿" + "\r\n".join([HEADER] + lines))
    return folder


def test_append_reads_every_csv_line(spark, drop_folder):
    out = dropfiles.append_folder(spark, drop_folder, tempfile.mkdtemp(prefix="t-") + "/table")
    assert out.count() == 8
    got = {r["info"] for r in out.collect()}
    assert {"arrived, sorted", 'said "hi"', "None", "NULL", "[x]"} <= got
    assert out.where(F.col("order_id").startswith("ZZ")).count() == 0
    assert out.where(F.col("time").isNull()).count() == 1
    dates = {str(r["load_date"]) for r in out.select("load_date").distinct().collect()}
    assert dates == {"2024-03-01", "2024-03-02"}


def test_upsert_later_line_wins_and_rerun_is_idempotent(spark, drop_folder):
    table = tempfile.mkdtemp(prefix="t-") + "/upsert"
    first = {(r["order_id"], str(r["time"])): r for r in dropfiles.upsert_folder(spark, drop_folder, table).collect()}
    assert len(first) == 6
    corrected = first[("AB0000000000001", "2024-03-01 10:00:00")]
    assert corrected["info"] == "corrected" and corrected["file_name"] == "scan_20240301_1_p000.csv"
    second = {(r["order_id"], str(r["time"])): tuple(r) for r in dropfiles.upsert_folder(spark, drop_folder, table).collect()}
    assert second == {k: tuple(v) for k, v in first.items()}
    assert [r["order_id"] for r in dropfiles.current_rejects(spark, table).collect()] == ["AB0000000000004"]


def test_isolated_load_rejects_whole_files(spark, drop_folder):
    base = tempfile.mkdtemp(prefix="t-")
    out = dropfiles.isolated_load(spark, drop_folder, base + "/table", base + "/rejects")
    files = {r["file_name"] for r in out.select("file_name").distinct().collect()}
    assert files == {"scan_20240301_0_p000.csv", "scan_20240301_1_p000.csv"}
    rejects = spark.read.parquet(base + "/rejects")
    assert {r["file_name"] for r in rejects.collect()} == {"scan_20240302_0_p000.csv", "scan_20240302_1_p000.csv"}


def test_load_report_lists_empty_files(spark, drop_folder):
    report = {r["file_name"]: (r["lines"], r["bad_lines"], r["loaded"])
              for r in dropfiles.load_report(spark, drop_folder).collect()}
    assert report["scan_20240303_0_p000.csv"] == (0, 0, True)
    assert report["scan_20240302_1_p000.csv"] == (1, 1, False)
    assert report["scan_20240302_0_p000.csv"] == (2, 1, False)
    assert "scan_20240301_0_p000.csv.bak" not in report


def test_null_policies(spark, drop_folder):
    lines = dropfiles.read_drop_lines(spark, drop_folder)
    text = dropfiles.apply_null_policy(lines, "text").where(F.col("order_id") == "AB0000000000002").first()
    assert text["type"] == "NULL" and text["info"] == "None"
    dflt = dropfiles.default_if_empty(lines).where(F.col("order_id") == "AB0000000000003").first()
    assert dflt["stationName"] == " " and dflt["type"] == "-1"


def test_daily_reload_replaces_partition(spark, drop_folder):
    table = tempfile.mkdtemp(prefix="t-") + "/daily"
    once = dropfiles.reload_day(spark, drop_folder, table).count()
    twice = dropfiles.reload_day(spark, drop_folder, table).count()
    assert once == twice == 8


def test_upsert_in_batches_equals_one_load(spark, drop_folder):
    import shutil

    names = sorted(n for n in os.listdir(drop_folder) if n.endswith(".csv"))
    first, second = tempfile.mkdtemp(prefix="b1-"), tempfile.mkdtemp(prefix="b2-")
    for name in names[:2]:
        shutil.copy(os.path.join(drop_folder, name), first)
    for name in names[2:]:
        shutil.copy(os.path.join(drop_folder, name), second)
    table = tempfile.mkdtemp(prefix="t-") + "/batched"
    dropfiles.upsert_folder(spark, first, table)
    batched = sorted(map(tuple, dropfiles.upsert_folder(spark, second, table).collect()), key=str)
    whole = sorted(map(tuple, dropfiles.upsert_folder(spark, drop_folder, tempfile.mkdtemp() + "/w").collect()),
                   key=str)
    assert batched == whole


def _drop(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join([HEADER] + lines))


def test_upsert_writes_only_the_dates_of_the_batch(spark, drop_folder):
    table = tempfile.mkdtemp(prefix="t-") + "/dated"
    dropfiles.upsert_folder(spark, drop_folder, table)
    day_files = lambda day: set(os.listdir(f"{table}/rows/part=2024-03-0{day}"))
    before = {day: day_files(day) for day in (1, 2)}
    later = tempfile.mkdtemp(prefix="later-")
    # the second day's files again: a time is mended, and one scan of that day is new
    _drop(later, "scan_20240302_0_p000.csv", ["AB0000000000004,2024-03-02 03:00:00,mended,S3,"])
    rows = dropfiles.upsert_folder(spark, later, table)
    assert day_files(1) == before[1] and day_files(2) != before[2]
    assert rows.count() == 7 and dropfiles.current_rejects(spark, table).count() == 0


def test_upsert_by_another_key(spark, drop_folder):
    rows = dropfiles.upsert_folder(spark, drop_folder, tempfile.mkdtemp(prefix="t-") + "/parcels", key=("order_id",))
    latest = {r["order_id"]: r["info"] for r in rows.collect()}
    assert len(latest) == 5 and latest["AB0000000000001"] == "corrected"


def test_unquoted_dialect_keeps_quotes_as_text(spark):
    folder = tempfile.mkdtemp(prefix="plain-")
    _drop(folder, "scan_20240301_0_p000.csv", ['AB1,2024-03-01 10:00:00,"said,S1,x'])
    row = dropfiles.read_drop_lines(spark, folder, quoted=False).first()
    assert (row["info"], row["stationName"], row["type"]) == ('"said', "S1", "x")


def test_unquoted_load_takes_every_character_as_written(spark):
    folder = tempfile.mkdtemp(prefix="plain-")
    _drop(folder, "scan_20240301_0_p000.csv", ['A1,t,say "x", 3F,,S', '"A2\\",,"a\\"b,NULL,x', '"A2\\",,"a\\"b,NULL,x'])
    rows = sorted(tuple(r)[:5] for r in ingest.scan_unquoted_load(spark, folder).collect())
    assert rows == [('"A2\\"', None, '"a\\"b', "NULL", "x")] * 2 + [("A1", "t", 'say "x"', " 3F", "-1")]


def test_milestones_keep_the_latest_scan_in_any_order_of_loading(spark):
    # Made-up scans: the older time comes in the later file, and one time is corrected there.
    first, second = tempfile.mkdtemp(prefix="m1-"), tempfile.mkdtemp(prefix="m2-")
    _drop(first, "scan_20240301_0_p000.csv", ["A1,2024-03-01 10:00:00,new,S1,x", "A1,2024-03-01 10:00:00,typo,S1,y",
                                              "A1,bad,kept apart,S1,x", "A1,2024-03-01 11:00:00,no type,S1,"])
    _drop(second, "scan_20240302_0_p000.csv", ["A1,2024-03-01 09:00:00,old,S1,x", "A1,2024-03-01 10:00:00,right,S1,y"])
    for folders in ([first, second], [second, first, first]):
        table = tempfile.mkdtemp(prefix="t-") + "/milestones"
        for folder in folders:
            merged = ingest.parcel_milestone_upsert(spark, folder, table)
        assert sorted((r["type"], r["info"]) for r in merged.collect()) == [("x", "new"), ("y", "right")]
        assert [r["info"] for r in dropfiles.current_rejects(spark, table).collect()] == ["kept apart"]


def test_reloading_one_day_leaves_the_files_of_others(spark):
    days = [tempfile.mkdtemp(prefix=f"day{d}-") for d in (1, 2)]
    for d, folder in enumerate(days, 1):
        _drop(folder, f"scan_2024030{d}_0_p000.csv", [f"A{d},2024-03-01 10:00:00,i,S1,x"] * 2)
    table = tempfile.mkdtemp(prefix="t-") + "/daily"
    assert ingest.scan_daily_rerun(spark, days, table).count() == 4
    files = {d: set(os.listdir(f"{table}/load_date=2024-03-0{d}")) for d in (1, 2)}
    assert dropfiles.reload_day(spark, days[0], table).count() == 4
    assert set(os.listdir(f"{table}/load_date=2024-03-02")) == files[2]
    assert set(os.listdir(f"{table}/load_date=2024-03-01")) != files[1]


def test_upsert_shuffles_rows_once(spark):
    rows = spark.range(20).selectExpr("cast(id % 5 as string) order_id", "timestamp_ntz'2024-01-01 00:00:00' time", "string(id) info",
                                      "'s' stationName", "'t' type", "'f' file_name", "id", "cast(id % 5 % 3 as string) part", "id % 5 % 2 share")
    best = dropfiles.latest_per_key(rows.repartition("part", "share"), F.col("id"), dealt_by=("part", "share"))
    assert best._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r["info"] for r in best.collect()) == ["15", "16", "17", "18", "19"]
