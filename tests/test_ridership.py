"""Current passenger figures and the analyses built on them."""

from railpulse.plans import models, ridership
from tests.rows import frame, survey, ts


def test_latest_record_wins_and_last_repeated_year_holds(spark):
    feed = frame(
        spark,
        "survey_feed",
        [
            survey("u1", "A", [(2020, 1), (2021, 2)], at=ts(1)),
            survey("u1", "A", [(2020, 1), (2021, 2), (2021, 3), (None, 9)], at=ts(2)),
            survey("u2", "B", [(2020, 5)], at=ts(1)),
            survey("u3", "B", [], at=ts(3)),
            survey("u4", "C", [(2021, None)], at=ts(1)),
        ],
    )
    rows = {(r.survey_id, r.year, r.passengers) for r in ridership.passengers_latest_figures(feed).collect()}
    assert rows == {("A", 2020, 1), ("A", 2021, 3), ("C", 2021, None)}


def test_ties_on_time_go_to_the_larger_uri(spark):
    feed = frame(spark, "survey_feed", [survey("u1", "A", [(2021, 1)]), survey("u2", "A", [(2021, 2)])])
    assert ridership.passengers_latest_figures(feed).first().passengers == 2


def test_outliers_use_median_absolute_deviation(spark):
    feed = frame(spark, "survey_feed", [survey("u", "A", [(2016, 10), (2017, 11), (2018, 12), (2019, 11), (2020, 40)])])
    rows = [(r.year, r.median, r.mad) for r in ridership.ridership_outlier_years(ridership.latest_figures(feed)).collect()]
    assert rows == [(2020, 11.0, 1.0)]


def test_forecast_meets_accuracy_on_held_out_surveys(spark, data_root, scratch):
    feed = spark.read.parquet(f"{data_root}/sf0.1/survey_feed.parquet")
    figures = ridership.latest_figures(feed)
    held_out = models.ridership_forecast(spark, feed, f"{scratch}/model-split", holdout_fraction=0.2)
    assert models.median_relative_error(held_out, figures, holdout_only=True, holdout_fraction=0.2) <= 0.10
    preds = models.ridership_forecast(spark, feed, f"{scratch}/model")
    assert models.median_relative_error(preds, figures, holdout_only=False) <= 0.10
    assert preds.where("predicted < 0").count() == 0
    again = models.predict(models.survey_features(figures), spark.read.parquet(f"{scratch}/model"))
    assert sorted(again.collect()) == sorted(preds.collect())
