"""How stations are connected: by railways that serve both, and on foot between stations of one name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.components import connected_components
from railpulse.operators.topk import top_k
from railpulse.plans.ridership import LATEST_FIGURES_SQL, stations_of_surveys


def fewest_rides(links: DataFrame, start: DataFrame) -> DataFrame:
    """``place, rides`` for every place that can be reached from ``start`` (``place``) over ``links`` (``place, railway``).

    Each round boards all railways that serve the places reached last, and reaches every further place on them, so a
    link is followed once. Rounds go on until nothing new is reached. Links meet by railway and place instead of
    being paired, so a railway with many stations costs no more than its stops.
    """
    open_links = links.dropDuplicates(["place", "railway"])
    reached = [start.select("place").distinct().withColumn("rides", F.lit(0).cast("bigint")).checkpoint()]
    while not reached[-1].isEmpty():
        last = reached[-1]
        boarded = open_links.join(last, "place", "left_semi").select("railway").distinct().checkpoint()
        stops = open_links.join(boarded, "railway", "left_semi").select("place").distinct()
        seen = reduce(DataFrame.unionByName, reached).select("place")
        reached.append(stops.join(seen, "place", "left_anti").withColumn("rides", F.lit(len(reached)).cast("bigint")).checkpoint())
        open_links = open_links.join(boarded, "railway", "left_anti").checkpoint()
    return reduce(DataFrame.unionByName, reached)


def rides_to_busiest_station(station_feed: DataFrame, figures: DataFrame, year: int = 2021) -> DataFrame:
    """Fewest trains between each station and those of the survey with most passengers in ``year``.

    One can walk between stations that share a title, any number of times, and ride between stations that share a
    railway. Every version of a station record counts. Stations without a way have null ``rides``.
    """
    stations = station_feed.select(F.col("same_as").alias("node")).distinct()
    titled = station_feed.where(F.col("title").isNotNull()).select("title", F.col("same_as").alias("src"))
    # One link per station and title: to the first station of that title.
    walks = titled.join(titled.groupBy("title").agg(F.min("src").alias("dst")), "title").select("src", "dst")
    places = connected_components(stations, walks).select(F.col("node").alias("station_id"), F.col("component").alias("place"))

    surveyed = stations_of_surveys(station_feed)
    known = figures.where((F.col("year") == year) & F.col("passengers").isNotNull())
    candidates = known.join(surveyed, "survey_id", "left_semi")
    busiest = top_k(candidates, [F.desc("passengers"), F.asc("survey_id")], 1).select("survey_id")
    targets = surveyed.join(busiest, "survey_id", "left_semi").select(F.col("station").alias("station_id"))

    served = station_feed.select(F.col("same_as").alias("station_id"), "railway").distinct()
    rides = fewest_rides(served.join(places, "station_id").select("place", "railway"), places.join(targets, "station_id"))
    return places.join(rides, "place", "left").select("station_id", "rides")


RIDES_TO_BUSIEST_STATION_SQL = f"""WITH RECURSIVE figures AS ({LATEST_FIGURES_SQL}),
surveyed AS (SELECT DISTINCT same_as AS station, s AS survey_id
             FROM (SELECT same_as, unnest(passenger_survey) AS s FROM station_feed) WHERE s IS NOT NULL),
busiest AS (SELECT survey_id FROM figures WHERE year = 2021 AND passengers IS NOT NULL AND survey_id IN (SELECT survey_id FROM surveyed)
            ORDER BY passengers DESC, survey_id LIMIT 1),
walk AS (SELECT DISTINCT a.same_as AS a, b.same_as AS b FROM station_feed a JOIN station_feed b ON a.title = b.title),
ride AS (SELECT DISTINCT a.same_as AS a, b.same_as AS b FROM station_feed a JOIN station_feed b ON a.railway = b.railway),
-- No shortest way takes more rides than there are railways.
reached AS (
  SELECT station, 0 AS rides FROM surveyed WHERE survey_id IN (SELECT survey_id FROM busiest)
  UNION
  SELECT step.b, r.rides + step.cost FROM reached r
  JOIN (SELECT a, b, 0 AS cost FROM walk UNION ALL SELECT a, b, 1 FROM ride) step ON step.a = r.station
  WHERE r.rides + step.cost <= (SELECT count(DISTINCT railway) FROM station_feed)),
fewest AS (SELECT station, min(rides) AS rides FROM reached GROUP BY station)
SELECT s.same_as AS station_id, CAST(f.rides AS BIGINT) AS rides
FROM (SELECT DISTINCT same_as FROM station_feed) s LEFT JOIN fewest f ON f.station = s.same_as
"""
