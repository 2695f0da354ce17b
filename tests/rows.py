"""Small hand-built raw tables for edge-case tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from railpulse import schemas

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2022, month, day, hour, tzinfo=UTC)


def station(uri, same_as, title, surveys, code="A01", railway="tx.Railway:Nagisa.L1", operator="tx.Operator:Nagisa", at=None):
    return (uri, same_as, title, railway, operator, code, surveys, at or ts(1))


def address(station_cd, name, post, g_cd=None, lon="140.0", lat="36.0", pref="71", status="0", close="0000-00-00"):
    return (station_cd, g_cd or station_cd, name, "k", "r", "1", pref, post, "addr", lon, lat, "2000-01-01", close, status, "1")


def postal(zip_code, area_code):
    return (area_code, "123  ", zip_code, "k", "k", "k", "p", "m", "t", "0", "0", "0", "0", "0", "0")


def census_row(area_code, level, day2015, res2015, name=None):
    counts = ["1"] * len(schemas.CENSUS_COUNT_COLUMNS)
    cols = schemas.CENSUS_COUNT_COLUMNS
    counts[cols.index("daytime_2015")] = day2015
    counts[cols.index("resident_2015")] = res2015
    return (area_code, level, area_code, "P" + area_code, "ja", name or f"Area {area_code}", *counts)


def timetable(uri, same_as, times, station="tx.Station:Nagisa.L1.S1", issued=1, at=None, calendar="tx.Calendar:Weekday",
              railway="tx.Railway:Nagisa.L1", types=None):
    deps = None
    if times is not None:
        deps = [(t, (types[i] if types else "tx.TrainType:Nagisa.Local"), "1", None) for i, t in enumerate(times)]
    return (uri, same_as, "tx.RailDirection:Nagisa.Inbound", railway, station, calendar, dt.date(2022, 1, issued),
            at or ts(issued), deps)


def survey(uri, same_as, figures, at=None, operator="tx.Operator:Nagisa"):
    return (uri, same_as, operator, figures, at or ts(1))


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.RAW[name])
