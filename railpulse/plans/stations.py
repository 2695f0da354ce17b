"""Station analyses: the station dimension, interchanges, complexes, name and postal matching
diagnostics, closed stations, coordinates, neighbours and districts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.numbers import array_len
from railpulse.functions.text import normalize_name, normalize_post, to_decimal_number, to_exact_decimal
from railpulse.operators.components import connected_components
from railpulse.operators.geo import nearest_neighbors
from railpulse.operators.latest import latest_by_key
from railpulse.plans.tables import station_locator

CITY_PREFECTURE = "71"


def current_station_records(station_feed: DataFrame) -> DataFrame:
    """One current record per station id: latest ``updated_at``, then larger ``uri``; copies collapse and
    a late row wins only when it is the newest."""
    return latest_by_key(station_feed, "same_as", ["updated_at", "uri"])


def transfer_stations(station_feed: DataFrame) -> DataFrame:
    """Names served by two or more railways, with their operators and station ids."""
    return (
        station_feed.where(F.col("title").isNotNull())
        .groupBy(F.col("title").alias("station_name"))
        .agg(
            F.count_distinct("railway").alias("railways"),
            F.count_distinct("operator").alias("operators"),
            F.sort_array(F.collect_set("same_as")).alias("station_ids"),
        )
        .where(F.col("railways") >= 2)
    )


def station_groups(station_feed: DataFrame) -> DataFrame:
    """Station ids grouped into complexes linked, transitively, by a shared exact title or a shared survey.

    Instead of linking every pair of ids that share a title or survey (quadratic in a busy hub), each id is
    linked to the smallest id sharing that attribute, which gives the same components with one edge per
    membership.
    """
    memberships = station_feed.select(
        "same_as", F.concat(F.lit("t:"), F.col("title")).alias("attr")
    ).where(F.col("attr").isNotNull()).unionByName(
        station_feed.select("same_as", F.explode("passenger_survey").alias("s"))
        .where(F.col("s").isNotNull())
        .select("same_as", F.concat(F.lit("s:"), F.col("s")).alias("attr"))
    ).distinct()
    anchors = memberships.groupBy("attr").agg(F.min("same_as").alias("anchor"))
    edges = memberships.join(anchors, "attr").select(F.col("same_as").alias("src"), F.col("anchor").alias("dst"))
    nodes = station_feed.select(F.col("same_as").alias("node")).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("station_id"), F.col("component").alias("group_id"), "group_size"
    )


def stations_per_railway(station_feed: DataFrame) -> DataFrame:
    """Distinct stations per railway and operator, and how many list at least one passenger survey."""
    return station_feed.groupBy("railway", "operator").agg(
        F.count_distinct("same_as").alias("stations"),
        F.count_distinct(F.when(array_len(F.col("passenger_survey")) > 0, F.col("same_as"))).alias("with_survey"),
    )


def postal_code_conflicts(postal_code: DataFrame) -> DataFrame:
    """Postal codes that map to two or more municipalities, with the codes and their row count."""
    return (
        postal_code.groupBy("zip_code")
        .agg(F.sort_array(F.collect_set("area_code")).alias("area_codes"), F.count(F.lit(1)).alias("row_count"))
        .where(F.size("area_codes") >= 2)
    )


def area_centroids(station_feed: DataFrame, station_address: DataFrame, postal_code: DataFrame) -> DataFrame:
    """Mean coordinates of the address rows that produce stations-table rows, per municipality."""
    titles = station_feed.where(F.col("title").isNotNull() & (F.size("passenger_survey") > 0)).select(
        F.col("title").alias("station_name")
    ).distinct()
    located = station_locator(station_address, postal_code).join(titles, "station_name", "left_semi")
    coords = station_address.select(
        "station_cd", to_exact_decimal(F.col("lon")).alias("lon"), to_exact_decimal(F.col("lat")).alias("lat")
    )
    rows = located.select("station_cd", "area_code").distinct().join(coords, "station_cd")
    n = F.count(F.lit(1))
    # Exact decimal sums divided once: the mean does not depend on how rows were split or ordered.
    return (
        rows.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .groupBy("area_code")
        .agg(
            n.alias("address_rows"),
            (F.sum("lon").cast("double") / n).alias("lon"),
            (F.sum("lat").cast("double") / n).alias("lat"),
        )
    )


def _flag(df: DataFrame, names: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: whether its ``title`` is among ``names.station_name``."""
    marks = names.select(F.col("station_name").alias("_n")).distinct().withColumn(flag, F.lit(True))
    return df.join(marks, df["title"] == marks["_n"], "left").drop("_n").fillna(False, [flag])


def lost_stations_report(station_feed: DataFrame, station_address: DataFrame, postal_code: DataFrame) -> DataFrame:
    """Station ids that produce no stations-table row, with the first reason that explains the loss:
    ``no_title``, ``no_address``, ``no_postal`` or ``no_survey``."""
    rows = station_feed.select("same_as", "title", (F.size("passenger_survey") > 0).alias("has_survey"))
    rows = _flag(rows, station_address.where(F.col("station_name").isNotNull()), "addr")
    rows = _flag(rows, station_locator(station_address, postal_code), "postal")
    per_id = rows.groupBy("same_as").agg(
        F.max(F.col("title").isNotNull()).alias("any_title"),
        F.max("addr").alias("any_addr"),
        F.max("postal").alias("any_postal"),
        F.max(F.col("postal") & F.coalesce(F.col("has_survey"), F.lit(False))).alias("produced"),
    )
    return per_id.where(~F.col("produced")).select(
        F.col("same_as").alias("station_id"),
        F.when(~F.col("any_title"), "no_title")
        .when(~F.col("any_addr"), "no_address")
        .when(~F.col("any_postal"), "no_postal")
        .otherwise("no_survey")
        .alias("reason"),
    )


def station_area_resolution(station_feed: DataFrame, station_address: DataFrame, postal_code: DataFrame) -> DataFrame:
    """Municipalities of each station id by name and postal matching, surveys ignored, with the number of
    distinct address rows behind each.

    Address rows are first counted per name and area; an address row has one name, so the titles of an id
    match disjoint rows and per-name counts simply add up. Ids therefore meet one row per name and area,
    never every address row of a popular name.
    """
    names = station_feed.where(F.col("title").isNotNull()).select("same_as", "title").distinct()
    per_name = (
        station_locator(station_address, postal_code)
        .groupBy("station_name", "area_code")
        .agg(F.count_distinct("station_cd").alias("rows"))
    )
    return (
        names.join(per_name, names["title"] == per_name["station_name"])
        .groupBy(F.col("same_as").alias("station_id"), "area_code")
        .agg(F.sum("rows").cast("bigint").alias("n_address_rows"))
    )


def unmatched_station_names(station_feed: DataFrame, station_address: DataFrame) -> DataFrame:
    """Feed titles with no exact address match, their normalized form, and how many address rows the
    normalized form would match."""
    titles = station_feed.where(F.col("title").isNotNull()).select("title").distinct()
    exact = station_address.select(F.col("station_name").alias("title")).distinct()
    missing = titles.join(exact, "title", "left_anti").withColumn("normalized", normalize_name(F.col("title")))
    per_name = station_address.where(F.col("station_name").isNotNull()).groupBy("station_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    candidates = per_name.groupBy(normalize_name(F.col("station_name")).alias("normalized")).agg(
        F.sum("n").alias("n_candidates")
    )
    return missing.join(candidates, "normalized", "left").select(
        "title", "normalized", F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates")
    )


def normalized_name_match(station_feed: DataFrame, station_address: DataFrame, postal_code: DataFrame) -> DataFrame:
    """The stations table built with normalized matching: names compared after NFKC, white-space removal and
    small-ヶ folding, postal codes after NFKC and white-space and hyphen removal. Output as
    :func:`railpulse.plans.tables.build_stations`; the title is output as given."""
    feed = station_feed.where(F.col("title").isNotNull() & (F.size("passenger_survey") > 0)).select(
        "uri", "same_as", "title", "station_code", "passenger_survey", normalize_name(F.col("title")).alias("key")
    )
    addresses = station_address.where(F.col("station_name").isNotNull()).select(
        normalize_name(F.col("station_name")).alias("key"), normalize_post(F.col("post")).alias("zip_code")
    )
    locator = addresses.join(postal_code.select("zip_code", "area_code"), "zip_code")
    return feed.join(locator, "key").select(
        F.col("uri").alias("id"),
        F.col("same_as").alias("station_id"),
        F.col("title").alias("station_name"),
        "zip_code",
        "area_code",
        "station_code",
        F.explode("passenger_survey").alias("survey_id"),
    )


def closed_stations_in_feed(station_feed: DataFrame, station_address: DataFrame) -> DataFrame:
    """Station ids whose name-matched address rows include closed ones (``e_status`` 2).

    Address rows are summarized per name first (rows, closed rows, last closing date); an address row has
    one name, so an id's titles match disjoint rows and the per-name figures add up without listing every
    address row for every id.
    """
    names = station_feed.where(F.col("title").isNotNull()).select("same_as", "title").distinct()
    closed = F.col("e_status") == "2"
    per_name = station_address.groupBy("station_name").agg(
        F.count_distinct("station_cd").alias("rows"),
        F.count_distinct(F.when(closed, F.col("station_cd"))).alias("closed"),
        F.max(F.when(closed, F.col("close_ymd"))).alias("last"),
    )
    return (
        names.join(per_name, names["title"] == per_name["station_name"])
        .groupBy(F.col("same_as").alias("station_id"))
        .agg(
            F.sum("rows").cast("bigint").alias("matched_rows"),
            F.sum("closed").cast("bigint").alias("closed_rows"),
            F.max("last").alias("last_close"),
        )
        .where(F.col("closed_rows") > 0)
    )


def stations_without_timetables(station_feed: DataFrame, timetable_feed: DataFrame) -> DataFrame:
    """Station ids that no timetable document names, with the railway of their current record."""
    served = timetable_feed.select(F.col("station").alias("same_as")).distinct()
    current = current_station_records(station_feed.select("same_as", "railway", "updated_at", "uri"))
    return current.join(served, "same_as", "left_anti").select(F.col("same_as").alias("station_id"), "railway")


def station_places(station_address: DataFrame) -> DataFrame:
    """City station places: one point per ``station_g_cd`` (its row with the smallest numeric
    ``station_cd`` among rows with parseable coordinates)."""
    rows = station_address.where(F.col("pref_cd") == CITY_PREFECTURE).select(
        "station_g_cd",
        "station_cd",
        to_decimal_number(F.col("lon")).alias("lon"),
        to_decimal_number(F.col("lat")).alias("lat"),
    ).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    numeric_cd = F.struct(F.col("station_cd").try_cast("decimal(38,0)"), F.col("station_cd"))
    return rows.groupBy("station_g_cd").agg(F.min_by(F.struct("lon", "lat"), numeric_cd).alias("p")).select(
        "station_g_cd", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")
    )


def nearest_stations(station_address: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest other city station places of every place, by great-circle distance."""
    places = station_places(station_address).select(
        F.col("station_g_cd").alias("id"),
        F.struct(F.col("station_g_cd").try_cast("decimal(38,0)"), F.col("station_g_cd")).alias("order_key"),
        "lat",
        "lon",
    )
    return nearest_neighbors(places, k).select(
        F.col("id").alias("station_g_cd"), "rank_no", F.col("neighbor_id").alias("neighbor_g_cd"), "distance_km"
    )


def station_clusters(station_address: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Service districts: city station places clustered by location with k-means (Spark ML, k-means||
    initialisation, distributed Lloyd iterations).

    Coordinates are projected to kilometres around the city's mean latitude so that distances are
    isotropic. Returns ``station_g_cd, district, lon, lat, center_lon, center_lat, distance_km,
    district_size``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    places = station_places(station_address)
    mean_lat = places.agg(F.avg("lat")).first()[0]
    if mean_lat is None:
        return places.sparkSession.createDataFrame(
            [],
            "station_g_cd string, district int, lon double, lat double, center_lon double, center_lat double, "
            "distance_km double, district_size bigint",
        )
    import math

    kx = 111.32 * math.cos(math.radians(mean_lat))
    ky = 110.57
    xy = places.withColumn("x", F.col("lon") * kx).withColumn("y", F.col("lat") * ky)
    feats = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(xy)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="district").fit(feats)
    assigned = model.transform(feats).select("station_g_cd", "lon", "lat", "x", "y", "district")
    centers = assigned.groupBy("district").agg(
        F.avg("lon").alias("center_lon"),
        F.avg("lat").alias("center_lat"),
        F.avg("x").alias("cx"),
        F.avg("y").alias("cy"),
        F.count(F.lit(1)).alias("district_size"),
    )
    return assigned.join(centers, "district").select(
        "station_g_cd",
        F.col("district").cast("int"),
        "lon",
        "lat",
        "center_lon",
        "center_lat",
        F.sqrt(F.pow(F.col("x") - F.col("cx"), 2) + F.pow(F.col("y") - F.col("cy"), 2)).alias("distance_km"),
        "district_size",
    )


# Reference SQL (DuckDB) over the raw tables registered under their names.
_DEC = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"

CURRENT_STATION_RECORDS_SQL = """
SELECT uri, same_as, title, railway, operator, station_code, passenger_survey, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY same_as ORDER BY updated_at DESC, uri DESC) AS rk FROM station_feed)
WHERE rk = 1
"""

TRANSFER_STATIONS_SQL = """
SELECT title AS station_name, CAST(count(DISTINCT railway) AS BIGINT) AS railways,
       CAST(count(DISTINCT operator) AS BIGINT) AS operators, list_sort(list(DISTINCT same_as)) AS station_ids
FROM station_feed WHERE title IS NOT NULL
GROUP BY title HAVING count(DISTINCT railway) >= 2
"""

STATION_GROUPS_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT same_as, 't:' || title AS attr FROM station_feed WHERE title IS NOT NULL
  UNION
  SELECT DISTINCT same_as, 's:' || s FROM (SELECT same_as, unnest(passenger_survey) AS s FROM station_feed) WHERE s IS NOT NULL),
e AS (SELECT DISTINCT a.same_as AS src, b.same_as AS dst FROM m a JOIN m b ON a.attr = b.attr),
reach(node, label) AS (
  SELECT DISTINCT same_as, same_as FROM station_feed
  UNION
  SELECT e.dst, r.label FROM reach r JOIN e ON e.src = r.node),
comp AS (SELECT node, min(label) AS group_id FROM reach GROUP BY node)
SELECT node AS station_id, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM comp
"""

STATIONS_PER_RAILWAY_SQL = """
SELECT railway, operator, CAST(count(DISTINCT same_as) AS BIGINT) AS stations,
       CAST(count(DISTINCT CASE WHEN coalesce(len(passenger_survey), 0) > 0 THEN same_as END) AS BIGINT) AS with_survey
FROM station_feed GROUP BY ALL
"""

POSTAL_CODE_CONFLICTS_SQL = """
SELECT zip_code, list_sort(list(DISTINCT area_code) FILTER (WHERE area_code IS NOT NULL)) AS area_codes,
       CAST(count(*) AS BIGINT) AS row_count
FROM postal_code GROUP BY zip_code HAVING count(DISTINCT area_code) >= 2
"""

AREA_CENTROIDS_SQL = f"""
WITH t AS (SELECT DISTINCT title FROM station_feed WHERE title IS NOT NULL AND len(passenger_survey) > 0),
loc AS (
  SELECT DISTINCT a.station_cd, p.area_code FROM station_address a
  JOIN postal_code p ON replace(a.post, '-', '') = p.zip_code
  WHERE a.station_name IN (SELECT title FROM t)),
c AS (
  SELECT station_cd,
         CASE WHEN regexp_full_match(lon, '{_DEC}') THEN TRY_CAST(lon AS DECIMAL(24,12)) END AS lon,
         CASE WHEN regexp_full_match(lat, '{_DEC}') THEN TRY_CAST(lat AS DECIMAL(24,12)) END AS lat
  FROM station_address)
SELECT loc.area_code, CAST(count(*) AS BIGINT) AS address_rows,
       CAST(sum(c.lon) AS DOUBLE) / count(*) AS lon, CAST(sum(c.lat) AS DOUBLE) / count(*) AS lat
FROM loc JOIN c ON c.station_cd = loc.station_cd
WHERE c.lon IS NOT NULL AND c.lat IS NOT NULL
GROUP BY loc.area_code
"""

LOST_STATIONS_REPORT_SQL = """
WITH names_addr AS (SELECT DISTINCT station_name FROM station_address WHERE station_name IS NOT NULL),
names_postal AS (
  SELECT DISTINCT a.station_name FROM station_address a JOIN postal_code p ON replace(a.post, '-', '') = p.zip_code),
r AS (
  SELECT f.same_as, f.title, coalesce(len(f.passenger_survey), 0) > 0 AS has_survey,
         coalesce(f.title IN (SELECT station_name FROM names_addr), false) AS addr,
         coalesce(f.title IN (SELECT station_name FROM names_postal), false) AS postal
  FROM station_feed f),
per AS (
  SELECT same_as, bool_or(title IS NOT NULL) AS any_title, bool_or(addr) AS any_addr, bool_or(postal) AS any_postal,
         bool_or(postal AND has_survey) AS produced
  FROM r GROUP BY same_as)
SELECT same_as AS station_id,
       CASE WHEN NOT any_title THEN 'no_title' WHEN NOT any_addr THEN 'no_address'
            WHEN NOT any_postal THEN 'no_postal' ELSE 'no_survey' END AS reason
FROM per WHERE NOT produced
"""

STATION_AREA_RESOLUTION_SQL = """
SELECT f.same_as AS station_id, p.area_code, CAST(count(DISTINCT a.station_cd) AS BIGINT) AS n_address_rows
FROM (SELECT DISTINCT same_as, title FROM station_feed WHERE title IS NOT NULL) f
JOIN station_address a ON a.station_name = f.title
JOIN postal_code p ON replace(a.post, '-', '') = p.zip_code
GROUP BY ALL
"""

CLOSED_STATIONS_IN_FEED_SQL = """
WITH m AS (
  SELECT DISTINCT f.same_as, a.station_cd, a.e_status, a.close_ymd
  FROM (SELECT DISTINCT same_as, title FROM station_feed WHERE title IS NOT NULL) f
  JOIN station_address a ON a.station_name = f.title)
SELECT same_as AS station_id, CAST(count(DISTINCT station_cd) AS BIGINT) AS matched_rows,
       CAST(count(DISTINCT station_cd) FILTER (WHERE e_status = '2') AS BIGINT) AS closed_rows,
       max(close_ymd) FILTER (WHERE e_status = '2') AS last_close
FROM m GROUP BY same_as HAVING count(DISTINCT station_cd) FILTER (WHERE e_status = '2') > 0
"""

STATIONS_WITHOUT_TIMETABLES_SQL = f"""
SELECT same_as AS station_id, railway FROM ({CURRENT_STATION_RECORDS_SQL})
WHERE same_as NOT IN (SELECT station FROM timetable_feed WHERE station IS NOT NULL)
"""

NEAREST_STATIONS_SQL = f"""
WITH raw AS (
  SELECT station_g_cd, station_cd,
         CASE WHEN regexp_full_match(lon, '{_DEC}') THEN TRY_CAST(lon AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(lat, '{_DEC}') THEN TRY_CAST(lat AS DOUBLE) END AS lat
  FROM station_address WHERE pref_cd = '71'),
pts AS (
  SELECT station_g_cd, lon, lat FROM (
    SELECT *, row_number() OVER (PARTITION BY station_g_cd ORDER BY TRY_CAST(station_cd AS DECIMAL(38,0)), station_cd) AS rk
    FROM raw WHERE lon IS NOT NULL AND lat IS NOT NULL) WHERE rk = 1),
pairs AS (
  SELECT a.station_g_cd, b.station_g_cd AS neighbor_g_cd,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km
  FROM pts a JOIN pts b ON a.station_g_cd <> b.station_g_cd)
SELECT station_g_cd, rank_no, neighbor_g_cd, distance_km FROM (
  SELECT station_g_cd, CAST(row_number() OVER (PARTITION BY station_g_cd
           ORDER BY distance_km, TRY_CAST(neighbor_g_cd AS DECIMAL(38,0)), neighbor_g_cd) AS INTEGER) AS rank_no,
         neighbor_g_cd, distance_km
  FROM pairs) WHERE rank_no <= 3
"""
