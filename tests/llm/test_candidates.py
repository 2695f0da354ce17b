"""What the licence and vector searches leave out before they compare anything."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from railpulse.llm import licences, nearest


def test_only_places_that_all_rare_words_name_are_verified(spark):
    """Template 0 has two indexed words, template 1 has one, and template 2 none."""
    index = [{"template": 0}, {"template": 0}, {"template": 1}]
    rows = [([-3, 0, 3, 3, 4, 6, 7, 9, 9],), ([3],), ([],)]
    found = spark.createDataFrame(rows, "begins array<long>").select(licences.named_by_all(F.col("begins"), index, 3).alias("kept"))
    assert [r.kept for r in found.collect()] == [[3, 4, 7, 9], [], []]


def test_a_text_with_one_rare_word_names_no_place(spark):
    templates = [licences.Template("mit", "under the mit license")]
    index = licences.rare_word_index(templates, 100, {"under": 50, "the": 90, "mit": 1, "license": 2})
    texts = [("mit students under the roof",), ("UNDER the MIT license",), ("mit license",), ("K license under the mit license",)]
    found = licences.find_licences(spark.createDataFrame(texts, "text string"), templates, index, least_score=0.0)
    # With no least score, everything that was verified is returned.
    assert [[(p.start, p.score) for p in r.licences.places] for r in found.collect()] == [[], [(0, 1.0)], [(-2, 0.0)], [(2, 1.0)]]


def test_blocks_are_copied_only_to_batches_that_visit_them(spark):
    blocks = spark.createDataFrame([(i, i % 4, i % 2) for i in range(80)], "vec_id long, ring int, part int")
    visited = spark.createDataFrame([(1, 2, 0, 5), (2, 2, 0, 5), (3, 2, 0, 6), (4, 3, 1, 5), (5, 9, 0, 5)], "query_id long, ring int, part int, batch int")
    copies = nearest.copies_for_batches(blocks, visited).groupBy("ring", "part", "batch").count().collect()
    assert sorted(map(tuple, copies)) == [(2, 0, 5, 20), (2, 0, 6, 20), (3, 1, 5, 20)]


def test_queries_are_paired_with_their_blocks_a_few_at_a_time():
    """A hundred queries that each visit all 40 blocks give 4,000 rows, but never more than 200 at once."""
    index = nearest.PivotIndex(np.zeros((1, 2)), longest=1.0)
    index.build_rings({(0, step): 10 for step in range(40)}, block_rows=10)
    queries = pd.DataFrame({"query_id": range(100), "query": [np.ones(2).tobytes()] * 100, "batch": 0, "least": -np.inf})
    found = list(index.visits(iter([queries]), most_rows=200))
    assert max(map(len, found)) == 200
    assert pd.concat(found).groupby("query_id")["ring"].nunique().tolist() == [40] * 100
