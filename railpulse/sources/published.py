"""Raw inputs in their published layouts: the operators' JSON-LD feeds and the bilingual census CSV.

The operators publish stations, station timetables and passenger surveys as JSON-LD records keyed like
``@id``, ``owl:sameAs`` and ``odpt:railway``. These readers declare those keys, read each delivery with
FAILFAST, and rename everything to the warehouse's raw-table columns (see :mod:`railpulse.schemas`), so the
rest of the library never sees the feed vocabulary.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse import schemas
from railpulse.sources.raw import read_json_records, union_by_name

S = T.StringType()

# Feed keys of the published JSON-LD records, in record order, and the column each becomes.
STATION_KEYS = {
    "@id": "uri", "owl:sameAs": "same_as", "dc:title": "title", "odpt:railway": "railway",
    "odpt:operator": "operator", "odpt:stationCode": "station_code", "odpt:passengerSurvey": "passenger_survey",
    "dc:date": "updated_at",
}
TIMETABLE_KEYS = {
    "@id": "uri", "owl:sameAs": "same_as", "odpt:railDirection": "rail_direction", "odpt:railway": "railway",
    "odpt:station": "station", "odpt:calendar": "calendar", "dct:issued": "issued_on", "dc:date": "updated_at",
    "odpt:stationTimetableObject": "departures",
}
DEPARTURE_KEYS = {
    "odpt:departureTime": "departure_time", "odpt:trainType": "train_type", "odpt:trainNumber": "train_number",
    "odpt:destinationStation": "destination",
}
SURVEY_KEYS = {
    "@id": "uri", "owl:sameAs": "same_as", "odpt:operator": "operator", "odpt:passengerSurveyObject": "surveys",
    "dc:date": "updated_at",
}
SURVEY_FIGURE_KEYS = {"odpt:surveyYear": "survey_year", "odpt:passengerJourneys": "passenger_journeys"}

_DEPARTURE = T.StructType(
    [T.StructField(k, T.ArrayType(S) if k == "odpt:destinationStation" else S) for k in DEPARTURE_KEYS]
)
_FIGURE = T.StructType([T.StructField(k, T.LongType()) for k in SURVEY_FIGURE_KEYS])

STATION_JSON = T.StructType(
    [T.StructField(k, T.ArrayType(S) if k == "odpt:passengerSurvey" else (T.TimestampType() if k == "dc:date" else S)) for k in STATION_KEYS]
)
TIMETABLE_JSON = T.StructType(
    [
        T.StructField(
            k,
            T.ArrayType(_DEPARTURE) if k == "odpt:stationTimetableObject"
            else T.DateType() if k == "dct:issued"
            else T.TimestampType() if k == "dc:date"
            else S,
        )
        for k in TIMETABLE_KEYS
    ]
)
SURVEY_JSON = T.StructType(
    [
        T.StructField(k, T.ArrayType(_FIGURE) if k == "odpt:passengerSurveyObject" else (T.TimestampType() if k == "dc:date" else S))
        for k in SURVEY_KEYS
    ]
)


def _col(key: str) -> Column:
    return F.col(f"`{key}`")


def _field(x: Column, key: str) -> Column:
    return x.getField(key)


def stations_from_json(df: DataFrame) -> DataFrame:
    return df.select(*[_col(k).alias(v) for k, v in STATION_KEYS.items()]).select(*schemas.STATION_FEED.fieldNames())


def timetables_from_json(df: DataFrame) -> DataFrame:
    def departure(x: Column) -> Column:
        return F.struct(
            _field(x, "odpt:departureTime").alias("departure_time"),
            _field(x, "odpt:trainType").alias("train_type"),
            _field(x, "odpt:trainNumber").alias("train_number"),
            F.try_element_at(_field(x, "odpt:destinationStation"), F.lit(1)).alias("destination"),
        )

    cols = [
        (F.transform(_col(k), departure) if v == "departures" else _col(k)).alias(v) for k, v in TIMETABLE_KEYS.items()
    ]
    return df.select(*cols).select(*schemas.TIMETABLE_FEED.fieldNames())


def surveys_from_json(df: DataFrame) -> DataFrame:
    def figure(x: Column) -> Column:
        return F.struct(*[_field(x, k).alias(v) for k, v in SURVEY_FIGURE_KEYS.items()])

    cols = [(F.transform(_col(k), figure) if v == "surveys" else _col(k)).alias(v) for k, v in SURVEY_KEYS.items()]
    return df.select(*cols).select(*schemas.SURVEY_FEED.fieldNames())


_JSON = {
    "station_feed": (STATION_JSON, stations_from_json),
    "timetable_feed": (TIMETABLE_JSON, timetables_from_json),
    "survey_feed": (SURVEY_JSON, surveys_from_json),
}


def read_published_feed(spark: SparkSession, name: str, paths: list[str], multi_line: bool = False) -> DataFrame:
    """Read published JSON-LD deliveries of one feed (any number of operators) as the raw table ``name``.

    Station and survey feeds are usually JSON Lines; timetable files are often one JSON array per file
    (``multi_line=True``).
    """
    schema, convert = _JSON[name]
    return convert(read_json_records(spark, paths, schema, multi_line=multi_line))


# Census CSV headers: identifiers by their exact header, counts by the rule below.
CENSUS_ID_HEADERS = {
    "No": "row_no", "地域階層": "area_level", "地域コード": "area_code", "Item number": "item_number",
    "地域": "area_name_ja", "District": "district",
}


def census_column_for(header: str) -> str | None:
    """Raw census column for a published header, e.g. ``昼間人口 Daytime population／平成27年 2015／男 Male``
    -> ``daytime_2015_male``; None for a header that is not a census count."""
    if header in CENSUS_ID_HEADERS:
        return CENSUS_ID_HEADERS[header]
    parts = header.split("／")  # full-width solidus separates measure, year and sex
    measure = "daytime" if "Daytime" in parts[0] else "resident" if "De jure" in parts[0] else None
    years = re.findall(r"(\d{4})\s*$", parts[1]) if len(parts) > 1 else []
    if measure is None or not years:
        return None
    sex = ""
    if len(parts) > 2:
        sex = "_male" if "Male" in parts[2] and "Female" not in parts[2] else "_female" if "Female" in parts[2] else ""
    return f"{measure}_{years[0]}{sex}"


def read_census_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the published census CSV (quoted bilingual headers, UTF-8) as the raw ``census`` table."""
    frames = []
    for p in paths:
        df = spark.read.option("header", "true").option("encoding", "UTF-8").option("mode", "FAILFAST").option("escape", '"').csv(p)
        renamed = {census_column_for(h): h for h in df.columns if census_column_for(h)}
        missing = [c for c in schemas.CENSUS_COLUMNS if c not in renamed]
        if missing:
            raise ValueError(f"census file {p} lacks columns for {missing}")
        frames.append(df.select(*[_col(renamed[c]).alias(c) for c in schemas.CENSUS_COLUMNS]))
    return union_by_name(frames)
