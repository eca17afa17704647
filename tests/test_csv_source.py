"""CSV field logs: columns by header name, missing markers, typed casts."""

from __future__ import annotations

import csv
import math
import os
import random
import tempfile

import pytest

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cohortlab.plans.study import exposure_summary
from cohortlab.sources.delimited import csv_to_study_folder, read_csv_table
from cohortlab.sources.schemas import LANDINGS_SCHEMA

# Made-up observer logs for the test. Columns are reordered, ``season`` and
# ``row_id`` are absent, an extra column is present, and the values include
# missing markers, junk and a whole number written with a decimal point.
LANDINGS_CSV = """\
month,start_time,bat_landing_to_food,habit,rat_period_start,rat_period_end,seconds_after_rat_arrival,risk,reward,sunset_time,hours_after_sunset,notes
12,30/12/2025 20:10,5,feed_direct,30/12/2025 20:00,30/12/2025 20:30,600,1,0,30/12/2025 19:40,0.5,x
12.0,30/12/2025 20:20,NA,,30/12/2025 20:00,30/12/2025 20:30,1200,0,1,30/12/2025 19:40,0.67,
n/a,30/12/2025 21:50,abc,"pick, then leave",30/12/2025 20:00,30/12/2025 20:30,,0.7,NaN,30/12/2025 19:40,2.17,y
1,??,3.5,NULL,,,,,,,,
"""

WATCH_CSV = """\
time,month,hours_after_sunset,bat_landing_number,food_availability,rat_minutes,rat_arrival_number
30/12/2025 20:00,12,0.33,4,2.5,1.5,1
30/12/2025 20:30,12,0.83,NA,,0,2.0
"""


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_csv_read_by_name_with_missing_markers(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = _write(folder, "landings.csv", LANDINGS_CSV)
    df = read_csv_table(spark, path, LANDINGS_SCHEMA)
    assert df.columns == [f.name for f in LANDINGS_SCHEMA.fields]
    rows = df.orderBy("start_time").collect()
    assert len(rows) == 4
    by_time = {r["start_time"]: r for r in rows}
    first = by_time["30/12/2025 20:10"]
    assert first["month"] == 12 and first["bat_landing_to_food"] == 5.0 and first["habit"] == "feed_direct"
    assert first["season"] is None
    second = by_time["30/12/2025 20:20"]
    assert second["month"] == 12  # written as 12.0
    assert second["bat_landing_to_food"] is None  # NA marker
    assert second["habit"] is None  # empty field
    third = by_time["30/12/2025 21:50"]
    assert third["month"] is None and third["bat_landing_to_food"] is None
    assert third["habit"] == "pick, then leave"
    assert third["risk"] == 0.7 and third["reward"] is None
    assert by_time["??"]["habit"] is None
    # Every row gets its own key.
    assert df.select(F.countDistinct("row_id")).first()[0] == 4


def test_csv_folder_runs_the_study(spark):
    folder = tempfile.mkdtemp(prefix="csv-study-")
    landings = _write(folder, "dataset1.csv", LANDINGS_CSV)
    watch = _write(folder, "dataset2.csv", WATCH_CSV)
    out = csv_to_study_folder(spark, landings, watch, os.path.join(folder, "study"))
    w = spark.read.parquet(os.path.join(out, "rat_watch.parquet"))
    assert dict(w.dtypes)["bat_landing_number"] == "bigint"
    assert sorted(r["rat_arrival_number"] for r in w.collect()) == [1, 2]
    summary = {r["rat_present"]: r for r in exposure_summary(spark, out).collect()}
    assert summary[1]["n"] == 2 and summary[0]["n"] == 2
    assert math.isclose(summary[1]["mean_delay"], 5.0)


def _small_splits(spark, size: str):
    """Settings that cut files into many splits, and those before."""
    keys = {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    return before


@pytest.mark.parametrize("size", ["200", "8k", "128m"])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_with_line_breaks_cross_splits(spark, size, end):
    """Made-up logs with quotes, commas and line breaks, some longer than a split."""
    rng = random.Random(size + end)
    bits = ["pick", ",", '"', "\n", "\r\n", " ", "é", "leave", "\n\n", '""']
    rows = []
    for i in range(300):
        habit = "".join(rng.choices(bits, k=rng.choice([0, 1, 3, 8, 200 if i % 50 == 0 else 2])))
        rows.append((2**53 + i, habit, rng.choice(["1", "12", ""])))
    folder = tempfile.mkdtemp(prefix="csv-split-")
    for k, names in enumerate((["row_id", "habit", "month"], ["month", "row_id", "habit"])):
        with open(os.path.join(folder, f"part{k}.csv"), "w", newline="") as out:
            log = csv.writer(out, lineterminator=end)
            log.writerow(names)
            for row in rows[k::2]:
                log.writerow([dict(zip(("row_id", "habit", "month"), row))[n] for n in names])
    before = _small_splits(spark, size)
    try:
        found = read_csv_table(spark, folder, LANDINGS_SCHEMA).select("row_id", "habit", "month").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, found)) == [(i, h or None, int(m) if m else None) for i, h, m in rows]


def test_large_logs_are_read_by_many_tasks(spark):
    folder = tempfile.mkdtemp(prefix="csv-tasks-")
    path = _write(folder, "log.csv", "month,habit\n" + '1,"pick\nthen ""leave"""\n' * 3000)
    before = _small_splits(spark, "8k")
    try:
        found = read_csv_table(spark, path, LANDINGS_SCHEMA)
        assert len(found.inputFiles()) > 4
        assert found.where(F.col("habit") == 'pick\nthen "leave"').select("row_id").distinct().count() == 3000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_numbers_missing_markers_and_empty_logs(spark):
    folder = tempfile.mkdtemp(prefix="csv-odd-")
    text = "row_id,month,risk,season,extra\n9007199254740993,7.0,12d,-nan,a\n\n5,1e1,1e-1, NaN,\n7,1.5,+.5,\"NA\"\n"
    found = read_csv_table(spark, _write(folder, "a.csv", text), LANDINGS_SCHEMA)
    assert sorted(map(tuple, found.select("row_id", "month", "risk", "season").collect())) == [
        (5, 10, 0.1, " NaN"), (7, None, 0.5, None), (9007199254740993, 7, None, None)]
    for name, text in (("b.csv", "row_id,month\n"), ("c.csv", "")):
        assert read_csv_table(spark, _write(folder, name, text), LANDINGS_SCHEMA).count() == 0


@pytest.fixture
def plans(monkeypatch):
    """The optimized plans of the tables written as Parquet."""
    found, write = [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        found.append(self._df._jdf.queryExecution().optimizedPlan().toString())
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    return found


def test_line_ends_and_numbers_are_told_without_repeated_patterns(spark, plans):
    """Made-up log lines with odd line ends, blank lines and numbers at the edge of their type."""
    folder = tempfile.mkdtemp(prefix="csv-ends-")
    path = os.path.join(folder, "a.csv")
    with open(path, "w", newline="") as out:
        out.write("row_id,month,risk,habit\r\n9223372036854775807.0, 7. ,1e400,a\r\r\n\r\n\r\r\n\n9223372036854775808,2147483648,.5,\"b\r\nc\"\n-5,-0,\t1,d\r\n")
    found = read_csv_table(spark, path, LANDINGS_SCHEMA).select("row_id", "month", "risk", "habit").collect()
    assert sorted(map(tuple, found), key=lambda r: r[3]) == [
        (2**63 - 1, 7, math.inf, "a"), (None, None, 0.5, "b\r\nc"), (-5, 0, None, "d")]
    assert len(plans) == 1 and plans[0].count("regexp_replace") == 1 and "regexp_extract" not in plans[0]


@pytest.mark.parametrize("note, scans", [("then leave", 1), ("long " * 2000, 2)])
def test_records_that_cross_splits_are_finished_in_the_same_pass(spark, plans, note, scans):
    """Made-up notes with line breaks; the quote of the last one is never closed."""
    habits = [f"pick {i}\n{note}\n" for i in range(600)]
    text = "month,habit\n" + "".join(f'1,"{h}"\n' for h in habits) + '1,"open\nend'
    path = _write(tempfile.mkdtemp(prefix="csv-cross-"), "log.csv", text)
    before = _small_splits(spark, "3001")
    try:
        found = read_csv_table(spark, path, LANDINGS_SCHEMA).select("habit").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r[0] for r in found) == sorted([*habits, "open\nend"])
    assert [plan.count("Relation [value") for plan in plans] == [scans]
