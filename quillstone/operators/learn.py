"""Models trained with Spark MLlib: a log-level classifier, a volume forecast and an
hours regression.  Training and scoring are distributed Spark jobs; the data are
aggregated first (distinct messages with weights, daily counts, per-allocation
totals) so the models see one row per distinct input rather than per log line.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.functions.columns import day_of, nan_to_null
from quillstone.operators.logs import ERROR_LEVEL, message_template
from quillstone.session import checkpointed

# The levels a classifier may predict.
LEVEL_LABELS = ["INFO", "WARNING", "ERROR", "DEBUG"]
HASH_FEATURES = 1 << 18

# Width of the hashed roles and tasks of the hours model, whatever their number.
CATEGORY_FEATURES = 1 << 10


def _message_text() -> F.Column:
    return F.concat_ws(" ", message_template("message"), F.col("message"))


def fit_level_classifier(logs: DataFrame) -> PipelineModel:
    """Train the level classifier on rows with one of the four standard levels.

    Rows are reduced to one per (message, level) with its row count as
    weight.  Words come from the number-masked template plus the raw text,
    hashed into a sparse vector; a multinomial naive Bayes model learns from
    one aggregation pass and is deterministic for the same data.
    """
    labelled = (logs.where(F.col("message").isNotNull() & F.col("level").isin(*LEVEL_LABELS))
                .groupBy("message", "level").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    indexer = StringIndexer(inputCol="level", outputCol="label", stringOrderType="alphabetAsc")
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}<>]+")
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", weightCol="weight",
                       modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[indexer, tokens, hashed, bayes]).fit(
        labelled.withColumn("text", _message_text()))


def predict_levels(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """(message, predicted_level) for a DataFrame with a ``message`` column."""
    to_level = IndexToString(inputCol="prediction", outputCol="predicted_level",
                             labels=model.stages[0].labels)
    scored = model.transform(messages.select("message").withColumn("text", _message_text()))
    return to_level.transform(scored).select("message", "predicted_level")


def level_classifier(logs: DataFrame) -> DataFrame:
    """Predict a level for every distinct non-NULL message, learning from the labelled rows.

    Without any labelled row there is nothing to learn from, and every
    message gets the first standard level.
    """
    messages = logs.where(F.col("message").isNotNull()).select("message").distinct()
    labelled = logs.where(F.col("message").isNotNull() & F.col("level").isin(*LEVEL_LABELS))
    if labelled.limit(1).count() == 0:
        return messages.withColumn("predicted_level", F.lit(LEVEL_LABELS[0]))
    return predict_levels(fit_level_classifier(logs), messages)


def _weighted_mean(value: F.Column) -> F.Column:
    return F.sum(F.col("weight") * value) / F.sum("weight")


def _weighted_deviation(value: F.Column) -> F.Column:
    variance = _weighted_mean(value * value) - F.pow(_weighted_mean(value), F.lit(2.0))
    return F.sqrt(F.greatest(F.lit(0.0), variance))


def volume_forecast(logs: DataFrame, horizon_days: int = 28, half_life_weeks: float = 4,
                    level: str = ERROR_LEVEL) -> DataFrame:
    """Forecast daily rows and ERROR rows for ``horizon_days`` after the data ends.

    The data begin and end with the first and last day whose volume reaches a
    tenth of the median day, so a few stray stamps do not move them.  Each
    forecast day gets the weighted mean (and a two-sigma band) of all days of the
    same weekday; a day's weight halves with every ``half_life_weeks`` weeks
    before the end, and days without rows count 0.
    The per-day counts are checkpointed (one row per day), so the log table
    is scanned once although the series is read three times.
    """
    daily = checkpointed(logs.where(F.col("timestamp").isNotNull())
                         .groupBy(day_of("timestamp").alias("date"))
                         .agg(F.count(F.lit(1)).alias("rows"),
                              F.count_if(F.col("level") == level).alias("errors")))
    median = daily.select(F.percentile_approx("rows", 0.5)).scalar()
    usual = daily.where(F.col("rows") * 10 >= median)
    start, end = usual.select(F.min("date")).scalar(), usual.select(F.max("date")).scalar()
    spark = logs.sparkSession
    history_days = spark.range(1).select(F.explode(F.sequence(start, end)).alias("date"))
    history = (history_days.join(daily, "date", "left")
               .select("date", F.coalesce("rows", F.lit(0)).alias("rows"),
                       F.coalesce("errors", F.lit(0)).alias("errors"))
               .withColumn("weekday", F.weekday("date"))
               .withColumn("weight", F.pow(F.lit(0.5), F.datediff(end, "date") / (7 * half_life_weeks))))
    profile = history.groupBy("weekday").agg(
        _weighted_mean(F.col("rows")).alias("forecast_rows"), _weighted_deviation(F.col("rows")).alias("rows_sd"),
        _weighted_mean(F.col("errors")).alias("forecast_error_rows"),
        _weighted_deviation(F.col("errors")).alias("errors_sd"),
        F.count(F.lit(1)).alias("basis_days"))
    future = (spark.range(1)
              .select(F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days)))
                      .alias("date"))
              .withColumn("weekday", F.weekday("date")))
    band = F.lit(2.0)
    return (future.join(profile, "weekday", "left")
            .select("date", (F.col("weekday") + 1).cast("int").alias("weekday"),
                    "forecast_rows",
                    F.greatest(F.lit(0.0), F.col("forecast_rows") - band * F.col("rows_sd"))
                    .alias("rows_low"),
                    (F.col("forecast_rows") + band * F.col("rows_sd")).alias("rows_high"),
                    "forecast_error_rows",
                    F.greatest(F.lit(0.0), F.col("forecast_error_rows") - band * F.col("errors_sd"))
                    .alias("error_rows_low"),
                    (F.col("forecast_error_rows") + band * F.col("errors_sd"))
                    .alias("error_rows_high"),
                    "basis_days"))


def allocation_hours_frame(time_entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """One row per allocation with its features and the hours tracked against it.

    Tracked hours are the entries' hours summed per (client, project, name,
    task) and joined to the allocation; allocations with no entries tracked 0.
    """
    keys = ["client", "project", "name", "task"]
    tracked = time_entries.groupBy(*keys).agg(F.sum(nan_to_null("hours")).alias("tracked"))
    planned_days = F.datediff("end_date", "start_date") + 1
    est = nan_to_null("estimated_hours")
    return (allocations.join(tracked, keys, "left").select(
        *keys, "role", "start_date", "end_date", est.alias("estimated_hours"),
        planned_days.cast("double").alias("planned_days"),
        F.coalesce("tracked", F.lit(0.0)).alias("tracked_hours"),
        F.coalesce(est, F.lit(0.0)).alias("est_value"),
        est.isNull().cast("double").alias("est_missing"),
        F.coalesce(F.greatest(planned_days, F.lit(0)), F.lit(0)).cast("double").alias("days_value"),
        planned_days.isNull().cast("double").alias("days_missing"),
    ))


def tracked_hours_model(time_entries: DataFrame, allocations: DataFrame,
                        test_share: float = 0.25, seed: int = 7) -> DataFrame:
    """Fit tracked hours on role, task, planned hours and planned length; score every allocation.

    Allocations are split into train and test by a seeded hash of their key,
    so the split does not depend on partitioning.  The output carries the
    split, so held-out error can be measured from it.
    """
    frame = allocation_hours_frame(time_entries, allocations)
    bucket = F.pmod(F.xxhash64(F.lit(seed), "client", "project", "name", "task", "role"),
                    F.lit(10_000))
    frame = frame.withColumn("split", F.when(bucket < int(test_share * 10_000), F.lit("test"))
                             .otherwise(F.lit("train")))
    stages = [
        FeatureHasher(inputCols=["role", "task"], outputCol="categories",
                      numFeatures=CATEGORY_FEATURES),
        VectorAssembler(inputCols=["categories", "est_value", "est_missing",
                                   "days_value", "days_missing"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="tracked_hours", regParam=0.1,
                         elasticNetParam=0.0),
    ]
    columns = ["client", "project", "role", "name", "task", "estimated_hours",
               "planned_days", "tracked_hours"]
    training = frame.where(F.col("split") == "train")
    if training.limit(1).count() == 0:
        return frame.select(*columns, F.lit(None).cast("double").alias("predicted_hours"), "split")
    model = Pipeline(stages=stages).fit(training)
    scored = model.transform(frame)
    return scored.select("client", "project", "role", "name", "task", "estimated_hours",
                         "planned_days", "tracked_hours",
                         F.col("prediction").alias("predicted_hours"), "split")


def held_out_error(scored: DataFrame) -> DataFrame:
    """Held-out RMSE of the model next to that of predicting the training mean."""
    train_mean = (scored.where(F.col("split") == "train")
                  .select(F.avg("tracked_hours")).first()[0])
    test = scored.where(F.col("split") == "test")
    return test.agg(
        F.sqrt(F.avg((F.col("predicted_hours") - F.col("tracked_hours")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.lit(train_mean) - F.col("tracked_hours")) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("test_rows"))
