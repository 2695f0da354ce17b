"""Timetable service analytics over the current version of every timetable.

Timetable documents are reissued (a later ``issued_on``) and re-delivered (a later ``updated_at``, or an
identical copy), so every analysis first reduces the feed to one current version per timetable id. Work
that concerns one timetable (first and last train, headways, trains after midnight) is done with array
expressions inside its row: no shuffle, and a hub timetable with hundreds of departures costs one row's
work. Counts per station, railway or hour pre-aggregate map-side, so a hub station holding a large share
of all rows does not overload one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.nested import pack_records, unpack_records
from railpulse.functions.numbers import array_len
from railpulse.functions.times import (
    hour_of_day,
    minute_of_day_sql,
    valid_time_sql,
    written_hour_sql,
)
from railpulse.operators.latest import latest_by_key
from railpulse.operators.sequence import neighbour_in_key

WEEKDAY = "tx.Calendar:Weekday"


def valid_times() -> Column:
    """Valid departure times of a document, in service (array) order. No other departure field is read."""
    return F.expr(f"filter(departures.departure_time, x -> {valid_time_sql('x')})")


def n_departures() -> Column:
    """How many departures a document lists, told from a single field of them."""
    return array_len(F.col("departures.departure_time"))


def current_timetables(timetable_feed: DataFrame, *wanted: Column | str) -> DataFrame:
    """The current version of each timetable id: latest ``issued_on``, then ``updated_at``, then ``uri``.

    A late-arriving older issue never wins; identical copies collapse. With ``wanted``, the result holds
    ``same_as`` and those columns only, computed per document before versions are compared. Whole documents are
    compressed until then.
    """
    order = ["issued_on", "updated_at", "uri"]
    if wanted:
        return latest_by_key(timetable_feed, "same_as", order, list(wanted))
    return unpack_records(latest_by_key(pack_records(timetable_feed), "same_as", order), timetable_feed.schema)


def timetable_latest_issue(timetable_feed: DataFrame) -> DataFrame:
    """One row per timetable id describing its current version and how many departures it lists."""
    described = ["uri", "station", "railway", "rail_direction", "calendar", "issued_on"]
    n = n_departures().cast("bigint").alias("n_departures")
    return current_timetables(timetable_feed, *described, n).withColumnRenamed("same_as", "timetable_id")


def valid_departures(timetable_feed: DataFrame, *keep: str) -> DataFrame:
    """One row per valid departure of the current timetables: ``keep`` columns, ``departure_time`` and
    ``hour_of_day``."""
    current = current_timetables(timetable_feed, *keep, valid_times().alias("times"))
    return current.select(*keep, F.explode("times").alias("departure_time")).withColumn(
        "hour_of_day", hour_of_day(F.col("departure_time"))
    )


def departures_per_hour(timetable_feed: DataFrame) -> DataFrame:
    """Valid current departures per station, direction, calendar and clock hour (24:xx counts as hour 0)."""
    deps = valid_departures(timetable_feed, "station", "rail_direction", "calendar")
    return deps.groupBy("station", "rail_direction", "calendar", "hour_of_day").agg(
        F.count(F.lit(1)).alias("departures")
    )


def first_last_departure(timetable_feed: DataFrame) -> DataFrame:
    """First and last valid train of each current timetable, in service order (a 00:15 or 24:15 train
    written at the end is the last one)."""
    first, last = (F.try_element_at(valid_times(), F.lit(i)) for i in (1, -1))
    ends = [first.alias("first_departure"), last.alias("last_departure")]
    current = current_timetables(timetable_feed, "station", "calendar", *ends)
    return current.where(F.col("first_departure").isNotNull()).withColumnRenamed("same_as", "timetable_id")


def _with_gaps(timetable_feed: DataFrame, *keep: str) -> DataFrame:
    """``gaps``: minutes between consecutive valid departures, mod 1440, for current timetables with two or more."""
    minutes = F.expr(
        f"transform(filter(departures.departure_time, x -> {valid_time_sql('x')}), x -> {minute_of_day_sql('x')})"
    )
    gaps = F.expr(
        "zip_with(slice(m, 2, greatest(size(m) - 1, 0)), slice(m, 1, greatest(size(m) - 1, 0)), "
        "(b, a) -> pmod(b - a, 1440))"
    )
    current = current_timetables(timetable_feed, *keep, minutes.alias("m"))
    return current.where(F.size("m") >= 2).select("same_as", *keep, gaps.alias("gaps"))


def headway_stats(timetable_feed: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean minutes between consecutive valid departures per current timetable."""
    g = _with_gaps(timetable_feed)
    return g.select(
        F.col("same_as").alias("timetable_id"),
        F.size("gaps").cast("bigint").alias("n_gaps"),
        F.array_min("gaps").cast("int").alias("min_headway"),
        F.array_max("gaps").cast("int").alias("max_headway"),
        (F.expr("aggregate(gaps, 0L, (acc, x) -> acc + x)") / F.size("gaps")).alias("avg_headway"),
    )


def headway_quantiles_approx(timetable_feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile weekday headway per railway.

    ``percentile_approx`` keeps a mergeable quantile sketch per railway, so the pooled gaps of a railway are
    never gathered in one place; the rank error is at most ``n / accuracy``.
    """
    weekday = _with_gaps(timetable_feed, "railway", "calendar").where(F.col("calendar") == WEEKDAY)
    gaps = weekday.select("railway", F.explode("gaps").alias("gap"))
    return gaps.groupBy("railway").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.percentile_approx("gap", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "railway", "n_gaps", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def peak_hour_service(timetable_feed: DataFrame) -> DataFrame:
    """Busiest weekday clock hour of each station over all its lines and directions (ties to the earlier
    hour), with its departures and the station's whole-day departures."""
    per_hour = weekday_departures_per_station(timetable_feed).withColumnRenamed("departures", "n")
    return per_hour.groupBy("station").agg(
        F.max_by("hour_of_day", F.struct(F.col("n"), -F.col("hour_of_day"))).alias("peak_hour"),
        F.max("n").alias("peak_departures"),
        F.sum("n").alias("daily_departures"),
    ).select("station", F.col("peak_hour").cast("int"), "peak_departures", "daily_departures")


def train_type_mix(timetable_feed: DataFrame) -> DataFrame:
    """Share of each train type (null its own group) among the current departures of each railway."""
    current = current_timetables(timetable_feed, "railway", F.col("departures.train_type").alias("types"))
    deps = current.select("railway", F.explode("types").alias("train_type"))
    counts = deps.groupBy("railway", "train_type").agg(F.count(F.lit(1)).alias("departures"))
    # One row per railway and train type remains, so this window is small.
    total = F.sum("departures").over(Window.partitionBy("railway"))
    return counts.withColumn("share", F.col("departures") / total)


def express_stop_stations(timetable_feed: DataFrame) -> DataFrame:
    """Stations (per railway and calendar) served by non-local trains, with those and all departures."""
    types = F.col("departures.train_type")
    non_local = F.filter(types, lambda t: t.isNotNull() & ~F.endswith(t, F.lit(".Local")))
    cur = current_timetables(
        timetable_feed, "station", "railway", "calendar", array_len(non_local).alias("non_local"), array_len(types).alias("n")
    )
    return (
        cur.groupBy("station", "railway", "calendar")
        .agg(
            F.sum("non_local").cast("bigint").alias("non_local_departures"),
            F.sum("n").cast("bigint").alias("departures"),
        )
        .where(F.col("non_local_departures") > 0)
    )


def railway_service_summary(timetable_feed: DataFrame) -> DataFrame:
    """Stations, current timetables, departures and empty timetables per railway and calendar."""
    cur = current_timetables(timetable_feed, "station", "railway", "calendar", n_departures().alias("n"))
    return cur.groupBy("railway", "calendar").agg(
        F.count_distinct("station").alias("stations"),
        F.count(F.lit(1)).alias("timetables"),
        F.sum("n").cast("bigint").alias("departures"),
        F.count(F.when(F.col("n") == 0, True)).alias("empty_timetables"),
    )


def late_night_service(timetable_feed: DataFrame) -> DataFrame:
    """Valid departures after midnight per station and calendar.

    A departure written with hour 0-3 or 24-29 counts when an earlier valid departure of the same document
    has an hour from 4 to 23, so early-morning first trains at 04:xx-style times are not mistaken for
    night service and 00:xx trains at the start of a document are excluded.
    """
    hours = F.expr(
        f"transform(filter(departures.departure_time, x -> {valid_time_sql('x')}), x -> {written_hour_sql('x')})"
    )
    cur = current_timetables(timetable_feed, "station", "calendar", hours.alias("h"))
    # 1-based position of the first departure with a daytime hour (0 when there is none).
    first_day = F.expr("array_position(transform(h, y -> y BETWEEN 4 AND 23), true)")
    counted = cur.select("station", "calendar", "h", first_day.alias("p")).select(
        "station",
        "calendar",
        F.expr("size(filter(h, (x, i) -> (x BETWEEN 0 AND 3 OR x BETWEEN 24 AND 29) AND p > 0 AND i + 1 > p))").alias(
            "n"
        ),
    )
    return (
        counted.groupBy("station", "calendar")
        .agg(F.sum("n").cast("bigint").alias("after_midnight"))
        .where(F.col("after_midnight") > 0)
    )


def departures_by_calendar(timetable_feed: DataFrame) -> DataFrame:
    """Current timetables and their departures per station and calendar (null its own group)."""
    cur = current_timetables(timetable_feed, "station", "calendar", n_departures().alias("n"))
    return cur.groupBy("station", "calendar").agg(
        F.count(F.lit(1)).alias("timetables"),
        F.sum("n").cast("bigint").alias("departures"),
    )


def weekday_departures_per_station(timetable_feed: DataFrame) -> DataFrame:
    """``station, hour_of_day, departures``: valid departures of current weekday timetables."""
    weekday = valid_departures(timetable_feed, "station", "calendar").where(F.col("calendar") == WEEKDAY)
    return weekday.groupBy("station", "hour_of_day").agg(F.count(F.lit(1)).alias("departures"))


#: Public holidays within the dates that are reported by default.
HOLIDAYS = [dt.date(2022, 5, day) for day in (3, 4, 5)]


def runs_on(calendar: Column, date: Column, holidays: list[dt.date]) -> Column:
    """Whether a timetable of this calendar type runs on a date. Unknown types never run."""
    day = F.dayofweek(date)  # 1 is Sunday
    holiday = date.isin(holidays) if holidays else F.lit(False)
    kind = F.when(holiday | (day == 1), "Holiday").when(day == 7, "Saturday").otherwise("Weekday")
    either = (calendar == "tx.Calendar:SaturdayHoliday") & (kind != "Weekday")
    return F.coalesce(either | (calendar == F.concat(F.lit("tx.Calendar:"), kind)), F.lit(False))


def service_by_date(
    timetable_feed: DataFrame, first: dt.date = dt.date(2022, 5, 1), last: dt.date = dt.date(2022, 12, 31),
    holidays: list[dt.date] = HOLIDAYS,
) -> DataFrame:
    """Timetables, stations and departures of each railway on every date from ``first`` to ``last``.

    On a date, the latest issue up to then is in force, and runs if its calendar says so. Issues of one day are first
    reduced to the last of them, so a timetable that is republished all the time has one row a day at most. Timetables
    are brought together by station before they are repeated for each date, so the repeated rows are not shuffled.
    """
    described = ["updated_at", "uri", "station", "railway", "calendar", n_departures().alias("n")]
    issues = timetable_feed.where(F.col("issued_on") <= last).groupBy("same_as", "issued_on").agg(
        F.max(F.struct(*described)).alias("issue")
    )
    following = F.lead("issued_on").over(Window.partitionBy("same_as").orderBy("issued_on"))
    held = issues.select(
        "issue.*", F.greatest("issued_on", F.lit(first)).alias("since"), F.coalesce(F.date_sub(following, 1), F.lit(last)).alias("until")
    ).where("since <= until")
    parts = int(timetable_feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = held.repartition(parts, "railway", "station")
    dates = F.filter(F.sequence("since", "until"), lambda d: runs_on(F.col("calendar"), d, holidays))
    running = held.select("railway", "station", "n", F.explode(dates).alias("service_date"))
    per_station = running.groupBy("service_date", "railway", "station").agg(F.count("*").alias("timetables"), F.sum("n").alias("n"))
    return per_station.groupBy("service_date", "railway").agg(
        F.sum("timetables").alias("timetables"), F.count("*").alias("stations"), F.sum("n").cast("bigint").alias("departures")
    )


def departures_per_area_hour(timetable_feed: DataFrame, station_areas: DataFrame) -> DataFrame:
    """Valid current weekday departures per municipality and clock hour.

    A station's municipalities are the distinct area codes of its stations-table rows; one with two areas
    counts in both. Departures are counted per station and hour before the join, so the join sees one row
    per station and hour rather than every departure.
    """
    per_station = weekday_departures_per_station(timetable_feed)
    areas = station_areas.select(F.col("station_id").alias("station"), "area_code")
    return (
        per_station.join(areas, "station")
        .groupBy("area_code", "hour_of_day")
        .agg(F.sum("departures").cast("bigint").alias("departures"))
    )


def timetable_changes(timetable_feed: DataFrame) -> DataFrame:
    """For each reissued timetable version, departure times added and removed against the previous version
    (multisets of non-null times; order of versions: issued_on, updated_at, uri).

    Each document's times travel as one text to the pair(s) of versions that it takes part in, as the newer or the older
    side, and are counted there. Exact copies of a document are divided out rather than removed up front, which avoids
    sorting the nested documents. The previous version of each version is found with
    :func:`railpulse.operators.sequence.neighbour_in_key`, so a timetable republished constantly is spread
    over many tasks instead of one window partition.
    """
    versions = timetable_feed.groupBy("same_as", "uri", "issued_on", "updated_at").agg(
        F.count(F.lit(1)).alias("copies")
    )
    ordered = neighbour_in_key(versions, "same_as", ["issued_on", "updated_at", "uri"], ["uri", "copies"])
    # One link row per version and side of a pair: the newer version itself and its predecessor.
    link = (
        ordered.where(F.col("prev_uri").isNotNull())
        .select(
            "same_as",
            F.col("uri").alias("pair"),
            "issued_on",
            "updated_at",
            F.explode(
                F.array(
                    F.struct(F.col("uri").alias("v"), F.lit(True).alias("newer"), F.col("copies").alias("copies")),
                    F.struct(F.col("prev_uri").alias("v"), F.lit(False).alias("newer"), F.col("prev_copies").alias("copies")),
                )
            ).alias("l"),
        )
        .select("same_as", "pair", "issued_on", "updated_at", "l.v", "l.newer", "l.copies")
    )
    times = timetable_feed.select(F.col("uri").alias("v"), F.to_json("departures.departure_time").alias("times"))
    keys = ["pair", "same_as", "issued_on", "updated_at"]
    # Only the narrow links are held in memory, so documents are not sorted for the join. The number of parts is given
    # because the times take far more space once they are rows.
    parts = int(timetable_feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paired = times.join(link.hint("shuffle_hash"), "v").repartition(parts, "pair")
    # A version without any departure time keeps a row with a null time.
    rows = paired.select(*keys, "newer", "copies", F.explode_outer(F.from_json("times", "array<string>")).alias("t"))

    def of_one_copy(side: Column) -> Column:
        n = F.count_if(side & F.col("t").isNotNull()) / F.max(F.when(side, F.col("copies")))
        return F.coalesce(n.cast("bigint"), F.lit(0))

    per_time = rows.groupBy(*keys, "t").agg(of_one_copy(F.col("newer")).alias("c"), of_one_copy(~F.col("newer")).alias("p"))
    return per_time.groupBy(*keys).agg(
        F.sum(F.greatest(F.col("c") - F.col("p"), F.lit(0))).cast("bigint").alias("added"),
        F.sum(F.greatest(F.col("p") - F.col("c"), F.lit(0))).cast("bigint").alias("removed"),
    ).select(F.col("same_as").alias("timetable_id"), F.col("pair").alias("uri"), "issued_on", "updated_at", "added", "removed")


def sample_timetables_by_railway(timetable_feed: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible stratified sample of current timetables: about ``fraction`` of each railway's.

    Each timetable gets a seeded hash of its id, and a railway keeps the tenth with the smallest hashes. Where
    that cut lies follows from counts of hash ranges; only timetables in the range that holds it are ranked. The
    same seed therefore always selects the same rows, and no railway is sorted as a whole.
    """
    cur = current_timetables(timetable_feed, "railway", "station", "calendar").withColumnRenamed("same_as", "timetable_id")
    cur = cur.withColumn("h", F.xxhash64(F.lit(seed), F.col("timetable_id")))
    cur = cur.withColumn("range", F.shiftright("h", 48))
    by_range = Window.partitionBy("railway").orderBy("range")
    counted = cur.groupBy("railway", "range").count().select(
        "railway",
        "range",
        F.coalesce(F.sum("count").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.ceil(F.sum("count").over(Window.partitionBy("railway")) * fraction).alias("wanted"),
        "count",
    )
    ranges = counted.where("before < wanted")
    drawn = cur.join(ranges, ["railway", "range"])
    whole = drawn.where("before + count <= wanted")
    rank = F.row_number().over(Window.partitionBy("railway").orderBy("h", "timetable_id"))
    cut = drawn.where("before + count > wanted").withColumn("rank", rank).where("rank <= wanted - before").drop("rank")
    return whole.unionByName(cut).select("timetable_id", "railway", "station", "calendar")


# Reference SQL (DuckDB) over the raw tables registered under their names.
_RE = "([0-9]|[01][0-9]|2[0-9]):[0-5][0-9]"
CURRENT_TIMETABLES_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY same_as ORDER BY issued_on DESC, updated_at DESC, uri DESC) AS rk
  FROM timetable_feed) WHERE rk = 1
"""
_CUR = f"WITH cur AS ({CURRENT_TIMETABLES_SQL})"
# Every departure element of the current versions with its 1-based position.
_ELEMS = f"""{_CUR},
elems AS (
  SELECT same_as, station, railway, rail_direction, calendar, d, pos FROM (
    SELECT same_as, station, railway, rail_direction, calendar, unnest(departures) AS d,
           unnest(range(1, coalesce(len(departures), 0) + 1)) AS pos
    FROM cur)),
valid AS (
  SELECT *, d.departure_time AS t, CAST(split_part(d.departure_time, ':', 1) AS INTEGER) AS wh,
         CAST(split_part(d.departure_time, ':', 1) AS INTEGER) * 60
           + CAST(split_part(d.departure_time, ':', 2) AS INTEGER) AS m
  FROM elems WHERE regexp_full_match(d.departure_time, '{_RE}'))"""

TIMETABLE_LATEST_ISSUE_SQL = f"""{_CUR}
SELECT same_as AS timetable_id, uri, station, railway, rail_direction, calendar, issued_on,
       CAST(coalesce(len(departures), 0) AS BIGINT) AS n_departures
FROM cur
"""

DEPARTURES_PER_HOUR_SQL = f"""{_ELEMS}
SELECT station, rail_direction, calendar, CAST(wh % 24 AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS departures
FROM valid GROUP BY ALL
"""

FIRST_LAST_DEPARTURE_SQL = f"""{_ELEMS},
ends AS (SELECT same_as, arg_min(t, pos) AS first_departure, arg_max(t, pos) AS last_departure FROM valid GROUP BY same_as)
SELECT c.same_as AS timetable_id, c.station, c.calendar, e.first_departure, e.last_departure
FROM cur c JOIN ends e ON e.same_as = c.same_as
"""

HEADWAY_STATS_SQL = f"""{_ELEMS},
g AS (SELECT same_as, ((m - lag(m) OVER (PARTITION BY same_as ORDER BY pos)) % 1440 + 1440) % 1440 AS gap FROM valid)
SELECT same_as AS timetable_id, CAST(count(gap) AS BIGINT) AS n_gaps, CAST(min(gap) AS INTEGER) AS min_headway,
       CAST(max(gap) AS INTEGER) AS max_headway, avg(gap) AS avg_headway
FROM g WHERE gap IS NOT NULL GROUP BY same_as
"""

PEAK_HOUR_SERVICE_SQL = f"""{_ELEMS},
per AS (SELECT station, wh % 24 AS hour, count(*) AS n FROM valid WHERE calendar = '{WEEKDAY}' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY n DESC, hour) AS rk,
                  sum(n) OVER (PARTITION BY station) AS daily FROM per)
SELECT station, CAST(hour AS INTEGER) AS peak_hour, CAST(n AS BIGINT) AS peak_departures,
       CAST(daily AS BIGINT) AS daily_departures
FROM ranked WHERE rk = 1
"""

TRAIN_TYPE_MIX_SQL = f"""{_ELEMS},
per AS (SELECT railway, d.train_type AS train_type, count(*) AS departures FROM elems GROUP BY ALL)
SELECT railway, train_type, CAST(departures AS BIGINT) AS departures,
       departures / (sum(departures) OVER (PARTITION BY railway))::DOUBLE AS share
FROM per
"""

EXPRESS_STOP_STATIONS_SQL = f"""{_CUR}
SELECT station, railway, calendar,
       CAST(sum(len(list_filter(coalesce(departures, []),
            lambda x: x.train_type IS NOT NULL AND NOT ends_with(x.train_type, '.Local')))) AS BIGINT) AS non_local_departures,
       CAST(sum(coalesce(len(departures), 0)) AS BIGINT) AS departures
FROM cur GROUP BY ALL HAVING non_local_departures > 0
"""

RAILWAY_SERVICE_SUMMARY_SQL = f"""{_CUR}
SELECT railway, calendar, CAST(count(DISTINCT station) AS BIGINT) AS stations, CAST(count(*) AS BIGINT) AS timetables,
       CAST(sum(coalesce(len(departures), 0)) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE coalesce(len(departures), 0) = 0) AS BIGINT) AS empty_timetables
FROM cur GROUP BY ALL
"""

LATE_NIGHT_SERVICE_SQL = f"""{_ELEMS},
firsts AS (SELECT same_as, min(pos) FILTER (WHERE wh BETWEEN 4 AND 23) AS p FROM valid GROUP BY same_as)
SELECT v.station, v.calendar, CAST(count(*) AS BIGINT) AS after_midnight
FROM valid v JOIN firsts f ON f.same_as = v.same_as
WHERE (v.wh BETWEEN 0 AND 3 OR v.wh BETWEEN 24 AND 29) AND v.pos > f.p
GROUP BY ALL
"""

DEPARTURES_BY_CALENDAR_SQL = f"""{_CUR}
SELECT station, calendar, CAST(count(*) AS BIGINT) AS timetables,
       CAST(sum(coalesce(len(departures), 0)) AS BIGINT) AS departures
FROM cur GROUP BY ALL
"""

TIMETABLE_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT same_as, uri, issued_on, updated_at FROM timetable_feed),
pairs AS (
  SELECT * FROM (SELECT *, lag(uri) OVER (PARTITION BY same_as ORDER BY issued_on, updated_at, uri) AS prev_uri FROM v)
  WHERE prev_uri IS NOT NULL),
one AS (SELECT uri, any_value(departures) AS departures FROM timetable_feed GROUP BY uri),
c AS (
  SELECT uri, t, count(*) AS c FROM (SELECT uri, unnest(departures) AS d FROM one) x, LATERAL (SELECT x.d.departure_time AS t)
  WHERE t IS NOT NULL GROUP BY ALL),
cur AS (SELECT pairs.uri, c.t, c.c FROM pairs JOIN c ON c.uri = pairs.uri),
prv AS (SELECT pairs.uri, c.t, c.c FROM pairs JOIN c ON c.uri = pairs.prev_uri),
d AS (
  SELECT coalesce(cur.uri, prv.uri) AS uri, coalesce(cur.c, 0) AS c, coalesce(prv.c, 0) AS p
  FROM cur FULL JOIN prv ON cur.uri = prv.uri AND cur.t = prv.t),
agg AS (SELECT uri, sum(greatest(c - p, 0)) AS added, sum(greatest(p - c, 0)) AS removed FROM d GROUP BY uri)
SELECT pairs.same_as AS timetable_id, pairs.uri, pairs.issued_on, pairs.updated_at,
       CAST(coalesce(agg.added, 0) AS BIGINT) AS added, CAST(coalesce(agg.removed, 0) AS BIGINT) AS removed
FROM pairs LEFT JOIN agg ON agg.uri = pairs.uri
"""


def _departures_per_area_hour_sql() -> str:
    from railpulse.plans.tables import STATIONS_SQL

    return f"""{_ELEMS},
stations AS ({STATIONS_SQL}),
areas AS (SELECT DISTINCT station_id AS station, area_code FROM stations)
SELECT a.area_code, CAST(v.wh % 24 AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS departures
FROM valid v JOIN areas a ON a.station = v.station
WHERE v.calendar = '{WEEKDAY}'
GROUP BY ALL
"""


DEPARTURES_PER_AREA_HOUR_SQL = _departures_per_area_hour_sql()

SERVICE_BY_DATE_SQL = """
WITH dates AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2022-05-01', DATE '2023-01-01', INTERVAL 1 DAY) t(d)),
in_force AS (
  SELECT * FROM (
    SELECT d, t.*, row_number() OVER (PARTITION BY d, same_as ORDER BY issued_on DESC, updated_at DESC, uri DESC) AS rk
    FROM dates JOIN timetable_feed t ON t.issued_on <= d) WHERE rk = 1),
days AS (SELECT *, d IN (DATE '2022-05-03', DATE '2022-05-04', DATE '2022-05-05') AS holiday, dayofweek(d) AS w FROM in_force)
SELECT d AS service_date, railway, count(*) AS timetables, count(DISTINCT station) AS stations,
       CAST(sum(coalesce(len(departures), 0)) AS BIGINT) AS departures
FROM days
WHERE CASE calendar WHEN 'tx.Calendar:Weekday' THEN w BETWEEN 1 AND 5 AND NOT holiday
                    WHEN 'tx.Calendar:Saturday' THEN w = 6 AND NOT holiday
                    WHEN 'tx.Calendar:Holiday' THEN w = 0 OR holiday
                    WHEN 'tx.Calendar:SaturdayHoliday' THEN w IN (0, 6) OR holiday END
GROUP BY d, railway
"""
