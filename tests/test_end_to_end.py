"""From raw files in their published layouts to checked tables and reports, run twice."""

import csv
import json
import os

from railpulse import schemas
from railpulse.cli import main as cli_main
from railpulse.plans import matching, reports, warehouse
from railpulse.sources import store
from railpulse.sources.inputs import read_inputs

CENSUS_HEADER = (
    ["No", "地域階層", "地域コード", "Item number", "地域", "District"]
    + [f"昼間人口 Daytime population／年 {y}" for y in schemas.CENSUS_YEARS]
    + ["昼間人口 Daytime population／年 2015／男 Male", "昼間人口 Daytime population／年 2015／女 Female"]
    + [f"常住人口 De jure population 1)／年 {y}" for y in schemas.CENSUS_YEARS]
    + ["常住人口 De jure population 1)／年 2015／男 Male", "常住人口 De jure population 1)／年 2015／女 Female"]
)


def _census_row(no, level, code, day, res):
    return [str(no), level, code, "", "区", f"Area {code}"] + ["1"] * 6 + [day, "1", "1"] + ["1"] * 6 + [res, "1", "1"]


def _write_raw(folder):
    """Write made-up deliveries: JSON Lines per operator, a pretty-printed timetable array, CSV lookups."""
    os.makedirs(folder, exist_ok=True)
    stations = {
        "a": [{"@id": "urn:1", "owl:sameAs": "tx.Station:A.L.X", "dc:title": "X", "odpt:railway": "tx.Railway:A.L",
               "odpt:operator": "tx.Operator:A", "odpt:stationCode": "L01", "odpt:passengerSurvey": ["tx.PassengerSurvey:A.X"],
               "dc:date": "2022-01-01T00:00:00Z"}],
        "b": [{"owl:sameAs": "tx.Station:B.M.Y", "@id": "urn:2", "dc:title": "Y", "odpt:railway": "tx.Railway:B.M",
               "odpt:operator": "tx.Operator:B", "odpt:stationCode": "M-01", "odpt:passengerSurvey": ["tx.PassengerSurvey:B.Y"],
               "dc:date": "2022-01-02T00:00:00Z"}],
    }
    for op, recs in stations.items():
        os.makedirs(f"{folder}/stations_{op}", exist_ok=True)
        with open(f"{folder}/stations_{op}/part.json", "w", encoding="utf-8") as f:
            f.write("\n".join(json.dumps(r, ensure_ascii=False) for r in recs) + "\n")
    timetables = [{"@id": "urn:t1", "owl:sameAs": "tx.StationTimetable:A.L.X.In.Weekday", "odpt:railDirection": "tx.RailDirection:A.In",
                   "odpt:railway": "tx.Railway:A.L", "odpt:station": "tx.Station:A.L.X", "odpt:calendar": "tx.Calendar:Weekday",
                   "dct:issued": "2022-01-01", "dc:date": "2022-01-01T00:00:00Z",
                   "odpt:stationTimetableObject": [{"odpt:departureTime": "05:00", "odpt:trainType": "tx.TrainType:A.Local",
                                                    "odpt:trainNumber": "1", "odpt:destinationStation": ["tx.Station:A.L.Z"]},
                                                   {"odpt:departureTime": "24:10"}]}]
    os.makedirs(f"{folder}/timetables", exist_ok=True)
    with open(f"{folder}/timetables/a.json", "w", encoding="utf-8") as f:
        json.dump(timetables, f, indent=2)
    surveys = [{"@id": "urn:s1", "owl:sameAs": "tx.PassengerSurvey:A.X", "odpt:operator": "tx.Operator:A",
                "odpt:passengerSurveyObject": [{"odpt:surveyYear": 2021, "odpt:passengerJourneys": 100}], "dc:date": "2022-01-01T00:00:00Z"},
               {"@id": "urn:s2", "owl:sameAs": "tx.PassengerSurvey:B.Y", "odpt:operator": "tx.Operator:B",
                "odpt:passengerSurveyObject": [{"odpt:surveyYear": 2021, "odpt:passengerJourneys": 40}, {"odpt:surveyYear": 2020, "odpt:passengerJourneys": 30}],
                "dc:date": "2022-01-01T00:00:00Z"}]
    os.makedirs(f"{folder}/surveys", exist_ok=True)
    with open(f"{folder}/surveys/s.json", "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(r) for r in surveys) + "\n")

    def write_csv(name, header, rows):
        os.makedirs(f"{folder}/{name}", exist_ok=True)
        with open(f"{folder}/{name}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            w = csv.writer(f, quoting=csv.QUOTE_ALL if name == "census" else csv.QUOTE_MINIMAL)
            w.writerow(header)
            w.writerows(rows)

    addr = [dict(zip(schemas.STATION_ADDRESS_COLUMNS, [str(i)] * 15)) for i in (1, 2)]
    addr[0].update(station_name="X", post="012-3456")
    addr[1].update(station_name="Y", post="100-0001")
    write_csv("address", schemas.STATION_ADDRESS_COLUMNS, [[r[c] for c in schemas.STATION_ADDRESS_COLUMNS] for r in addr])
    post = [dict(zip(schemas.POSTAL_CODE_COLUMNS, ["p"] * 15)) for _ in (1, 2)]
    post[0].update(zip_code="0123456", area_code="71101")
    post[1].update(zip_code="1000001", area_code="71102")
    write_csv("postal", schemas.POSTAL_CODE_COLUMNS, [[r[c] for c in schemas.POSTAL_CODE_COLUMNS] for r in post])
    write_csv("census", CENSUS_HEADER, [_census_row(1, "0", "71000", "900", "100"), _census_row(2, "2", "71101", "500", "50"),
                                        _census_row(3, "2", "71102", "300", "50")])
    spec = {
        "station_feed": {"format": "published-jsonl", "paths": [f"{folder}/stations_a", f"{folder}/stations_b"]},
        "timetable_feed": {"format": "published-json", "paths": [f"{folder}/timetables"]},
        "survey_feed": {"format": "published-jsonl", "paths": [f"{folder}/surveys"]},
        "station_address": {"format": "csv", "paths": [f"{folder}/address"]},
        "postal_code": {"format": "csv", "paths": [f"{folder}/postal"]},
        "census": {"format": "published-csv", "paths": [f"{folder}/census"]},
    }
    with open(f"{folder}/inputs.json", "w", encoding="utf-8") as f:
        json.dump(spec, f)
    return spec


def test_raw_files_to_checked_tables_and_reports(spark, scratch):
    spec = _write_raw(f"{scratch}/raw")
    wh = f"{scratch}/warehouse"
    first = sorted(map(tuple, warehouse.build_warehouse(spark, read_inputs(spark, spec), wh).collect()))
    second = sorted(map(tuple, warehouse.build_warehouse(spark, read_inputs(spark, spec), wh).collect()))
    assert first == second == [
        ("passengers", 3, ">", 0, True), ("population", 3, ">", 0, True),
        ("stations", 2, ">", 0, True), ("timetables", 2, ">", 0, True),
    ]
    read = {n: store.read_warehouse_table(spark, wh, n) for n in schemas.WAREHOUSE}
    assert sorted((r.station_id, r.zip_code, r.area_code) for r in read["stations"].collect()) == [
        ("tx.Station:A.L.X", "0123456", "71101"), ("tx.Station:B.M.Y", "1000001", "71102")
    ]
    assert [r.train_type for r in read["timetables"].orderBy("departure_time").collect()] == ["tx.TrainType:A.Local", None]
    rows = matching.area_survey_rows_of(read["stations"])
    q1 = [tuple(r) for r in reports.top_areas_by_stations(read["population"], rows, 10).collect()]
    assert q1 == [("71101", "Area 71101", 1), ("71102", "Area 71102", 1), ("71000", "Area 71000", 0)]
    q2 = [tuple(r) for r in reports.day_night_gap_ridership(read["population"], rows, read["passengers"]).collect()]
    assert q2 == [("71101", "Area 71101", 450, 100), ("71102", "Area 71102", 250, 40)]


def test_command_line_builds_from_an_input_spec(spark, scratch, capsys):
    _write_raw(f"{scratch}/raw")
    cli_main(["build-warehouse", "--inputs", f"{scratch}/raw/inputs.json", "--warehouse", f"{scratch}/wh"])
    cli_main(["sql", "--warehouse", f"{scratch}/wh", "SELECT count(*) AS n FROM timetables"])
    out = capsys.readouterr().out
    assert "passengers" in out and "|2  |" in out


def test_command_line_lists_and_runs_jobs(spark, data_root, scratch, capsys):
    cli_main(["list"])
    names = capsys.readouterr().out.split()
    assert "build_warehouse" in names and "top_areas_by_stations" in names and "census_long" in names
    cli_main(["run", "census_long", "--source", f"{data_root}/sf0.001", "--output", f"{scratch}/long"])
    assert spark.read.parquet(f"{scratch}/long").count() > 0
    cli_main(["run", "top_areas_by_stations", "--source", f"{data_root}/sf0.001", "--show", "3"])
    assert "n_stations" in capsys.readouterr().out
