"""Name-normalized matching on the given tables, against SQL that calls Python's Unicode normalization."""

import unicodedata

import pytest

from railpulse import jobs
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows


def _name(value):
    text = "".join(ch for ch in unicodedata.normalize("NFKC", value) if not ch.isspace())
    return text.replace("ヶ", "ケ")


def _post(value):
    return "".join(ch for ch in unicodedata.normalize("NFKC", value) if not ch.isspace()).replace("-", "")


def _con(folder):
    con = duck(folder)
    con.create_function("norm_name", _name, ["VARCHAR"], "VARCHAR")
    con.create_function("norm_post", _post, ["VARCHAR"], "VARCHAR")
    return con


UNMATCHED_SQL = """
WITH t AS (SELECT DISTINCT title FROM station_feed WHERE title IS NOT NULL
           AND title NOT IN (SELECT station_name FROM station_address WHERE station_name IS NOT NULL)),
c AS (SELECT norm_name(station_name) AS normalized, count(*) AS n FROM station_address
      WHERE station_name IS NOT NULL GROUP BY 1)
SELECT t.title, norm_name(t.title) AS normalized, CAST(coalesce(c.n, 0) AS BIGINT) AS n_candidates
FROM t LEFT JOIN c ON c.normalized = norm_name(t.title)
"""

NORMALIZED_MATCH_SQL = """
SELECT f.uri AS id, f.same_as AS station_id, f.title AS station_name, p.zip_code, p.area_code, f.station_code,
       unnest(f.passenger_survey) AS survey_id
FROM station_feed f
JOIN station_address a ON norm_name(f.title) = norm_name(a.station_name)
JOIN postal_code p ON norm_post(a.post) = p.zip_code
WHERE f.title IS NOT NULL AND a.station_name IS NOT NULL
"""


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_unmatched_names_match_sql_with_python_normalization(spark, data_root, source):
    folder = f"{data_root}/{source}"
    assert same_rows(rows_of_spark(jobs.unmatched_station_names(spark, folder)), rows_of_duck(_con(folder), UNMATCHED_SQL))


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_normalized_matching_matches_sql_with_python_normalization(spark, data_root, source):
    folder = f"{data_root}/{source}"
    got = rows_of_spark(jobs.normalized_name_match(spark, folder))
    expected = rows_of_duck(_con(folder), NORMALIZED_MATCH_SQL)
    assert len(got) == len(expected) and same_rows(got, expected)
    exact = rows_of_spark(jobs.build_stations(spark, folder))
    assert len(got) >= len(exact)
