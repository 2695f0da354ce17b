"""Learned models of ridership.

``ridership_forecast`` predicts each survey's 2021 figure from its 2016-2020 figures and its operator:
per operator, the median growth ratio from 2020 to 2021 is learned from the surveys that have both figures
and applied to each survey's 2020 figure; a held-out split of surveys (by a seeded hash of the survey id)
can be set aside to measure accuracy on surveys the model has not seen. The ratios form a small stored model table, so predictions can be
repeated without retraining. ``ridership_service_model`` fits a Spark ML linear regression of station
ridership on weekday service and area population and reports how well service explains demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.plans import ridership

FEATURE_YEARS = [2016, 2017, 2018, 2019, 2020]
TARGET_YEAR = 2021
ALL_OPERATORS = "*"


def survey_features(figures: DataFrame) -> DataFrame:
    """One row per survey: ``survey_id, operator, p2016 .. p2020, p2021`` (null where absent)."""
    return figures.groupBy("survey_id").agg(
        F.first("operator", ignorenulls=True).alias("operator"),
        *[F.max(F.when(F.col("year") == y, F.col("passengers"))).alias(f"p{y}") for y in FEATURE_YEARS + [TARGET_YEAR]],
    )


def in_training_split(survey_id, holdout_fraction: float, seed: int):
    """Deterministic split by a seeded hash of the survey id (stable across runs and cluster layouts)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), survey_id), F.lit(10000))
    return bucket >= int(holdout_fraction * 10000)


def train_growth_model(features: DataFrame, holdout_fraction: float = 0.0, seed: int = 11) -> DataFrame:
    """Median 2020-to-2021 growth ratio per operator and overall (``operator = '*'``) over training surveys
    (all labelled surveys unless ``holdout_fraction`` sets some aside)."""
    train = features.where(
        (F.col("p2020") > 0) & (F.col(f"p{TARGET_YEAR}") > 0) & in_training_split(F.col("survey_id"), holdout_fraction, seed)
    ).withColumn("ratio", F.col(f"p{TARGET_YEAR}") / F.col("p2020"))
    by_operator = train.groupBy("operator").agg(
        F.percentile_approx("ratio", 0.5, 10000).alias("ratio"), F.count(F.lit(1)).alias("n_train")
    )
    overall = train.agg(F.percentile_approx("ratio", 0.5, 10000).alias("ratio"), F.count(F.lit(1)).alias("n_train"))
    return by_operator.unionByName(overall.withColumn("operator", F.lit(ALL_OPERATORS)))


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """``survey_id, predicted``: 2021 passengers for every survey with a 2020 figure; never negative.

    Surveys of an operator the model has not seen use the overall ratio, a single stored number.
    """
    overall = model.where(F.col("operator") == ALL_OPERATORS).select("ratio").first()
    fallback = F.lit(overall["ratio"] if overall and overall["ratio"] is not None else 1.0)
    per_op = model.where(F.col("operator") != ALL_OPERATORS).select("operator", F.col("ratio").alias("ratio_op"))
    scored = features.where(F.col("p2020").isNotNull()).join(per_op, "operator", "left")
    ratio = F.coalesce(F.col("ratio_op"), fallback)
    return scored.select("survey_id", F.greatest(F.lit(0.0), F.col("p2020") * ratio).alias("predicted"))


def ridership_forecast(
    spark: SparkSession, survey_feed: DataFrame, model_path: str, holdout_fraction: float = 0.0, seed: int = 11
) -> DataFrame:
    """Train the growth model, store it at ``model_path`` and predict 2021 from the stored model."""
    features = survey_features(ridership.latest_figures(survey_feed))
    train_growth_model(features, holdout_fraction, seed).write.mode("overwrite").parquet(model_path)
    return predict(features, spark.read.parquet(model_path))


def median_relative_error(predictions: DataFrame, figures: DataFrame, holdout_only: bool, holdout_fraction: float = 0.2, seed: int = 11) -> float | None:
    """Median of |predicted - actual| / actual over surveys with a positive 2021 figure."""
    actual = figures.where((F.col("year") == TARGET_YEAR) & (F.col("passengers") > 0)).select(
        "survey_id", F.col("passengers").alias("actual")
    )
    rows = predictions.join(actual, "survey_id")
    if holdout_only:
        rows = rows.where(~in_training_split(F.col("survey_id"), holdout_fraction, seed))
    return rows.agg(F.median(F.abs(F.col("predicted") - F.col("actual")) / F.col("actual"))).first()[0]


def service_features(
    figures: DataFrame,
    station_feed: DataFrame,
    timetable_feed: DataFrame,
    survey_areas: DataFrame,
    population: DataFrame,
    year: int = TARGET_YEAR,
) -> DataFrame:
    """Per surveyed station: passengers of ``year``, weekday departures at its stations, and the mean
    daytime and resident population of its municipalities."""
    per_dep = ridership.ridership_per_departure(figures, station_feed, timetable_feed, year)
    areas = survey_areas.join(
        population.select("area_code", "daytime_population", "population"), "area_code"
    )
    area_pop = areas.groupBy("survey_id").agg(
        F.avg("daytime_population").alias("area_daytime_population"), F.avg("population").alias("area_population")
    )
    return per_dep.join(area_pop, "survey_id").where(
        F.col("area_daytime_population").isNotNull() & F.col("area_population").isNotNull()
    )


def ridership_service_model(features: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit passengers ~ weekday departures + area daytime population + area resident population.

    Returns per survey ``survey_id, passengers, weekday_departures, area_daytime_population,
    area_population, predicted, residual, passengers_per_departure``. The fitted pipeline is saved to
    ``model_path`` when given.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    cols = ["weekday_departures", "area_daytime_population", "area_population"]
    data = features.select("survey_id", F.col("passengers").cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in cols])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", predictionCol="predicted", regParam=0.0),
        ]
    )
    # Fitting reads the features several times; keep them (one row per survey) for the duration of the fit.
    data = data.persist()
    model = pipeline.fit(data)
    data.unpersist()
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data)
    return scored.select(
        "survey_id",
        F.col("label").cast("bigint").alias("passengers"),
        F.col("weekday_departures").cast("bigint").alias("weekday_departures"),
        "area_daytime_population",
        "area_population",
        "predicted",
        (F.col("label") - F.col("predicted")).alias("residual"),
        F.when(F.col("weekday_departures") > 0, F.col("label") / F.col("weekday_departures")).alias(
            "passengers_per_departure"
        ),
    )
