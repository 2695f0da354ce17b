"""Declared schemas of the raw inputs and of the four warehouse tables.

Nothing is inferred: reading JSON or Parquet with a declared schema skips an inference pass over the data
and keeps column types stable when a delivery happens to lack a field.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

DEPARTURE = T.StructType(
    [
        T.StructField("departure_time", S),
        T.StructField("train_type", S),
        T.StructField("train_number", S),
        T.StructField("destination", S),
    ]
)

SURVEY_FIGURE = T.StructType([T.StructField("survey_year", L), T.StructField("passenger_journeys", L)])

STATION_FEED = T.StructType(
    [
        T.StructField("uri", S),
        T.StructField("same_as", S),
        T.StructField("title", S),
        T.StructField("railway", S),
        T.StructField("operator", S),
        T.StructField("station_code", S),
        T.StructField("passenger_survey", T.ArrayType(S)),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TIMETABLE_FEED = T.StructType(
    [
        T.StructField("uri", S),
        T.StructField("same_as", S),
        T.StructField("rail_direction", S),
        T.StructField("railway", S),
        T.StructField("station", S),
        T.StructField("calendar", S),
        T.StructField("issued_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("departures", T.ArrayType(DEPARTURE)),
    ]
)

SURVEY_FEED = T.StructType(
    [
        T.StructField("uri", S),
        T.StructField("same_as", S),
        T.StructField("operator", S),
        T.StructField("surveys", T.ArrayType(SURVEY_FIGURE)),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Lookup files arrive as CSV, so every column is text; leading zeros in codes must survive.
STATION_ADDRESS_COLUMNS = [
    "station_cd", "station_g_cd", "station_name", "station_name_k", "station_name_r", "line_cd", "pref_cd",
    "post", "address", "lon", "lat", "open_ymd", "close_ymd", "e_status", "e_sort",
]
POSTAL_CODE_COLUMNS = [
    "area_code", "old_zip_code", "zip_code", "prefecture_kana", "munic_kana", "town_kana", "prefecture",
    "munic", "town", "a1", "a2", "a3", "a4", "a5", "a6",
]
CENSUS_YEARS = [1985, 1990, 1995, 2000, 2005, 2010, 2015]
CENSUS_COUNT_COLUMNS = (
    [f"daytime_{y}" for y in CENSUS_YEARS]
    + ["daytime_2015_male", "daytime_2015_female"]
    + [f"resident_{y}" for y in CENSUS_YEARS]
    + ["resident_2015_male", "resident_2015_female"]
)
CENSUS_COLUMNS = ["row_no", "area_level", "area_code", "item_number", "area_name_ja", "district"] + CENSUS_COUNT_COLUMNS


def all_strings(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, S) for c in columns])


STATION_ADDRESS = all_strings(STATION_ADDRESS_COLUMNS)
POSTAL_CODE = all_strings(POSTAL_CODE_COLUMNS)
CENSUS = all_strings(CENSUS_COLUMNS)

DELIVERY_LOG = T.StructType(
    [
        T.StructField("receipt_id", S),
        T.StructField("feed", S),
        T.StructField("operator", S),
        T.StructField("uri", S),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("file_name", S),
    ]
)

HOURLY_DEPARTURES = T.StructType([T.StructField("hour", L), T.StructField("departures", L)])

TIMETABLE_ARCHIVE = T.StructType(
    [
        T.StructField("uri", S),
        T.StructField("same_as", S),
        T.StructField("station", S),
        T.StructField("calendar", S),
        T.StructField("issued_on", T.DateType()),
        T.StructField("hours", T.ArrayType(HOURLY_DEPARTURES)),
    ]
)

# Inputs of the warehouse.
RAW = {
    "station_feed": STATION_FEED,
    "timetable_feed": TIMETABLE_FEED,
    "survey_feed": SURVEY_FEED,
    "station_address": STATION_ADDRESS,
    "postal_code": POSTAL_CODE,
    "census": CENSUS,
}
# All tables of a source folder: the inputs of the warehouse, and records kept beside them.
SOURCES = RAW | {"delivery_log": DELIVERY_LOG, "timetable_archive": TIMETABLE_ARCHIVE}

# Warehouse tables.
STATIONS = all_strings(["id", "station_id", "station_name", "zip_code", "area_code", "station_code", "survey_id"])
TIMETABLES = all_strings(["id", "timetable_id", "direction", "railway", "station", "departure_time", "train_type"])
POPULATION = T.StructType(
    [T.StructField(c, S) for c in ["area_code", "area_name_ja", "area_name"]]
    + [
        T.StructField(c, L)
        for c in [
            "daytime_population", "daytime_population_male", "daytime_population_female",
            "population", "population_male", "population_female",
        ]
    ]
)
PASSENGERS = T.StructType(
    [T.StructField("id", S), T.StructField("survey_id", S), T.StructField("year", L), T.StructField("passengers", L)]
)

WAREHOUSE = {
    "stations": STATIONS,
    "timetables": TIMETABLES,
    "population": POPULATION,
    "passengers": PASSENGERS,
}
# Tables stored with a directory per value of these columns.
PARTITIONING = {"passengers": ["year"]}
