"""A model of how indoor temperature follows the weather and the time of day."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weather series that explain the temperature indoors.
WEATHER = ["temperature", "solar"]
#: Strength of the penalty that keeps effects small unless the data speak for them.
PENALTY = 0.1


def _with_features(hours: DataFrame, weather: DataFrame, usual: dict[str, float]) -> DataFrame:
    """Weather as its departure from the usual, none where unknown, and the hour as a place on a circle."""
    angle = F.hour("hour") * F.lit(math.pi / 12)
    joined = hours.join(weather, "hour", "left").withColumns({
        **{s: F.coalesce(F.col(s) - F.lit(usual[s]), F.lit(0.0)) for s in WEATHER}, "east": F.sin(angle), "north": F.cos(angle)})
    return VectorAssembler(inputCols=[*WEATHER, "east", "north"], outputCol="features").transform(joined)


def predict_last_hours(indoor: DataFrame, weather: DataFrame, test_hours: int = 168) -> DataFrame:
    """``actual`` and ``predicted`` temperature of every sensor in the last hours; learnt from all hours before.

    ``indoor`` has ``sensorID``, ``hour`` and ``actual``; ``weather`` one column a series by ``hour``.
    A sensor's prediction is its mean so far plus what weather and time of day add; a
    sensor without earlier hours starts from the mean of all.  ``by_mean`` is the plain mean.
    """
    latest = indoor.agg(F.max("hour")).first()[0]
    start = F.lit(latest) - F.expr(f"interval {test_hours - 1} hours")
    past, test = indoor.where(F.col("hour") < start), indoor.where(F.col("hour") >= start)
    means = past.groupBy("sensorID").agg(F.avg("actual").alias("mean"))
    overall = past.agg(F.avg("actual")).first()[0] or 0.0
    usual_row = past.select("hour").distinct().join(weather, "hour").agg(*[F.avg(s).alias(s) for s in WEATHER]).first()
    usual = {s: usual_row[s] or 0.0 for s in WEATHER}

    departures = _with_features(past.join(means, "sensorID").withColumn("label", F.col("actual") - F.col("mean")), weather, usual)
    asked = _with_features(test.join(means, "sensorID", "left"), weather, usual)
    if departures.isEmpty():
        predicted = asked.withColumn("prediction", F.lit(0.0))
    else:
        predicted = LinearRegression(regParam=PENALTY).fit(departures).transform(asked)
    base = F.coalesce("mean", F.lit(overall))
    return predicted.select("sensorID", "hour", "actual", (base + F.col("prediction")).alias("predicted"),
                            F.col("mean").alias("by_mean"))


def errors(predictions: DataFrame) -> DataFrame:
    """One row: the root mean square errors of the model and of the sensors' plain means, over sensors with a past."""
    def error(guess: str) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col(guess) - F.col("actual"), 2)))

    return predictions.where("by_mean is not null").agg(
        F.count("*").alias("hours"), error("predicted").alias("model_error"), error("by_mean").alias("mean_error"))
