"""How likely each user is to come back in their second month, told from their first week.

Events are first counted per user and calendar day, which collapses a busy account where its events
are read; everything after works on these day rows. The model is a logistic regression that Spark
fits on all users whose second month lies far enough back, and it is tried on the users after them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.events import CLEAN_EVENT_NAMES
from cairn.functions.time import utc_date
from cairn.operators.slices import seconds_between
from cairn.plans.product import EVENT_KEY, resolve_events
from cairn.sources.sinks import read_published, replace_table

FIRST_WEEK_DAYS = 7
RETURN_DAYS = (28, 56)
"""A user returns with an event from the first to before the second of these days after their first."""
TEST_DAYS = 180
"""For so many days before the newest users with a known outcome, users test the model."""

_FEATURES = ["events", "active_days", "span_days", *CLEAN_EVENT_NAMES]


def _after(start: str, days: int) -> Column:
    return F.col(start) + F.make_dt_interval(days=F.lit(days))


def first_weeks(track_events: DataFrame) -> DataFrame:
    """Per user: when they were first seen, whether they returned, their part in training, and what
    they did in their first week.

    The week's figures come from whole calendar days that end within seven days of the first event.
    ``returned`` is null for users whose second month isn't over.
    """
    events = resolve_events(track_events).select(*EVENT_KEY).where("unified_user_id is not null and timestamp is not null").distinct()
    days = events.groupBy("unified_user_id", utc_date("timestamp").alias("day")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("event_name_clean") == name).alias(name) for name in CLEAN_EVENT_NAMES])
    dated = days.withColumn("first_seen_at", F.min("first").over(Window.partitionBy("unified_user_id")))

    in_week = F.date_add("day", 1).cast("timestamp") <= _after("first_seen_at", FIRST_WEEK_DAYS)
    back = (F.col("last") >= _after("first_seen_at", RETURN_DAYS[0])) & (F.col("first") < _after("first_seen_at", RETURN_DAYS[1]))
    users = dated.groupBy("unified_user_id", "first_seen_at").agg(
        F.bool_or(back).alias("returned"), F.count_if(in_week).alias("active_days"),
        F.coalesce(F.max(F.when(in_week, seconds_between("first_seen_at", "last") / 86_400)), F.lit(0.0)).alias("span_days"),
        *[F.coalesce(F.sum(F.when(in_week, F.log1p(c))), F.lit(0.0)).alias(c) for c in ("events", *CLEAN_EVENT_NAMES)])
    newest = track_events.select(F.max("timestamp")).scalar()
    age = seconds_between(F.col("first_seen_at"), newest) / 86_400
    split = F.when(age < RETURN_DAYS[1], "new").when(age < RETURN_DAYS[1] + TEST_DAYS, "test").otherwise("train")
    return users.withColumn("split", split).withColumn("returned", F.when(F.col("split") != "new", F.col("returned")))


def train_return_model(users: DataFrame, path: str) -> PipelineModel | None:
    """Fit on the train users and save the model, or return None when these don't show both outcomes."""
    train = users.where("split = 'train'").withColumn("label", F.col("returned").cast("double"))
    if train.select("label").distinct().count() < 2:
        return None
    model = Pipeline(stages=[
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)]).fit(train)
    model.write().save(path)
    return PipelineModel.load(path)  # without the training summary, which holds on to the session


def score_users(users: DataFrame, model: PipelineModel | None) -> DataFrame:
    """The probability that each user returns; without a model, the same for all."""
    if model is None:
        scored = users.withColumn("return_probability", F.lit(0.5))
    else:
        scored = model.transform(users).withColumn("return_probability", vector_to_array("probability")[1])
    return scored.select("unified_user_id", "first_seen_at", "split", "returned", "return_probability")


def user_return_scores(spark: SparkSession, track_events: DataFrame, root: str) -> DataFrame:
    """Train, save the model as ``<root>/model``, publish all scores and the model's quality, and return the scores."""
    replace_table(first_weeks(track_events), root, "first_weeks")
    users = read_published(spark, root, "first_weeks")
    replace_table(score_users(users, train_return_model(users, f"{root}/model")), root, "return_scores")
    scores = read_published(spark, root, "return_scores")
    test = scores.where("split = 'test'").withColumn("label", F.col("returned").cast("double"))
    outcomes = test.agg(F.count(F.lit(1)).alias("test_users"), F.count_if("returned").alias("returned_users"))
    found = outcomes.first()
    ranked = 0 < found["returned_users"] < found["test_users"]
    right = BinaryClassificationEvaluator(rawPredictionCol="return_probability").evaluate(test) if ranked else None
    replace_table(outcomes.withColumn("pairs_in_order", F.lit(right).cast("double")), root, "model_quality")
    return scores


def model_quality(spark: SparkSession, root: str) -> DataFrame:
    """The test users, how many returned, and in what share of all pairs of a returned and another
    user the returned one scores higher."""
    return read_published(spark, root, "model_quality")
