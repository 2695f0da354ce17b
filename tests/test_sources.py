"""Readers and writers: declared schemas, strict JSON layouts, union by name, partitioned overwrite and
per-year replacement, snapshot versions."""

import json
import os

import pytest
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.plans import tables, warehouse
from railpulse.sources import raw, store
from tests.rows import frame, survey


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_json_lines_feeds_union_by_name(spark, scratch):
    rec = {"uri": "u1", "same_as": "tx.PassengerSurvey:Nagisa.A", "operator": "tx.Operator:Nagisa",
           "surveys": [{"survey_year": 2021, "passenger_journeys": 5}], "updated_at": "2022-01-01T00:00:00Z"}
    other = dict(reversed(list(rec.items())))  # same record, fields in another order
    _write(f"{scratch}/a/part.json", json.dumps(rec) + "\n")
    _write(f"{scratch}/b/part.json", json.dumps(other) + "\n")
    df = raw.read_feed(spark, "survey_feed", [f"{scratch}/a", f"{scratch}/b"], fmt="jsonl")
    assert df.count() == 2 and df.distinct().count() == 1
    assert tables.build_passengers(df).first().passengers == 5


def test_pretty_printed_json_in_line_mode_fails(spark, scratch):
    _write(f"{scratch}/p/doc.json", json.dumps([{"uri": "u1", "same_as": "x"}], indent=2))
    with pytest.raises(Exception):
        raw.read_feed(spark, "survey_feed", [f"{scratch}/p"], fmt="jsonl").collect()
    doc = raw.read_feed(spark, "survey_feed", [f"{scratch}/p"], fmt="json")
    assert [r.uri for r in doc.collect()] == ["u1"]


def test_csv_lookup_binds_columns_by_header_name(spark, scratch):
    header = list(reversed(schemas.POSTAL_CODE_COLUMNS))
    values = {c: c for c in header}
    values.update(zip_code="0123456", area_code="71101")
    _write(f"{scratch}/postal/p.csv", ",".join(header) + "\n" + ",".join(values[c] for c in header) + "\n")
    df = raw.read_feed(spark, "postal_code", [f"{scratch}/postal"], fmt="csv")
    row = df.first()
    assert (row.zip_code, row.area_code) == ("0123456", "71101")


def test_partitioned_overwrite_drops_missing_years_and_replace_keeps_them(spark, scratch):
    first = frame(spark, "survey_feed", [survey("u", "A", [(2019, 1), (2020, 2), (2021, 3)])])
    warehouse.write_table(tables.build_passengers(first), scratch, "passengers")
    second = frame(spark, "survey_feed", [survey("u", "A", [(2020, 20), (2021, 30)])])
    warehouse.write_table(tables.build_passengers(second), scratch, "passengers")
    back = store.read_warehouse_table(spark, scratch, "passengers")
    assert sorted((r.year, r.passengers) for r in back.collect()) == [(2020, 20), (2021, 30)]
    assert back.columns == ["id", "survey_id", "year", "passengers"] and dict(back.dtypes)["year"] == "bigint"
    warehouse.replace_passenger_years(tables.build_passengers(frame(spark, "survey_feed", [survey("v", "A", [(2021, 99)])])), scratch)
    back = store.read_warehouse_table(spark, scratch, "passengers")
    assert sorted((r.year, r.passengers) for r in back.collect()) == [(2020, 20), (2021, 99)]


def test_year_filter_prunes_partitions(spark, scratch):
    feed = frame(spark, "survey_feed", [survey("u", "A", [(2019, 1), (2021, 3)])])
    warehouse.write_table(tables.build_passengers(feed), scratch, "passengers")
    df = warehouse.passengers_of_year(spark, scratch, 2021)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2021" in plan
    assert [r.passengers for r in df.collect()] == [3]
    assert warehouse.passengers_of_year(spark, scratch, 1999).count() == 0


def test_empty_partitioned_table_reads_back_with_schema(spark, scratch):
    warehouse.write_table(tables.build_passengers(frame(spark, "survey_feed", [])), scratch, "passengers")
    back = store.read_warehouse_table(spark, scratch, "passengers")
    assert back.count() == 0 and dict(back.dtypes)["year"] == "bigint"


def test_snapshot_versions_ignore_uncommitted_writes(spark, scratch):
    t = store.SnapshotTable(spark, scratch, schemas.PASSENGERS)
    assert t.current().count() == 0
    t.commit(spark.createDataFrame([("a", "s", 2021, 1)], schemas.PASSENGERS))
    os.makedirs(f"{scratch}/v00000002")  # a write that stopped before committing
    assert t.committed_versions() == [1]
    assert t.commit(spark.createDataFrame([("b", "s", 2021, 2)], schemas.PASSENGERS)) == 2
    assert [r.id for r in t.current().collect()] == ["b"]
    assert t.current().where(F.col("year") == 2021).count() == 1


def test_input_spec_rejects_missing_tables_and_unknown_formats(spark, scratch):
    from railpulse.sources.inputs import read_input, read_inputs

    with pytest.raises(ValueError):
        read_inputs(spark, {"station_feed": {"format": "parquet", "paths": [scratch]}})
    with pytest.raises(ValueError):
        read_input(spark, "station_feed", "xml", [scratch])
    with pytest.raises(ValueError):
        read_input(spark, "postal_code", "published-csv", [scratch])
