"""How rooms and their sensors behave: spells of fine dust, how they follow the weather, sensors that drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.functions import columns as C

#: Health guideline for the mean of fine dust over a day, in micrograms per cubic metre.
DUST_GUIDELINE = 15
DAY_MICROS = 86_400_000_000
#: Hours by which a room may follow the outdoor temperature.
MAX_LAG = 24
#: Series that vary by less have no correlation.
MIN_SPAN = 1e-9


def _micros(time: str) -> Column:
    return F.unix_micros(F.col(time).cast("timestamp"))


def day_means(readings: DataFrame) -> DataFrame:
    """(sensorID, at, day, n, total, readings_of_day) of each time of a sensor, over the 24 hours up to it.

    A day's times need only that day and the one before, so each reading time is given
    to both and no task has to hold all times of a busy sensor.
    """
    times = (readings.withColumn("value", C.decimal_value("dataValue")).where("value is not null and messageDate is not null")
             .groupBy("sensorID", F.col("messageDate").alias("at")).agg(F.sum("value").alias("value"), F.count("*").alias("n")))
    own = F.to_date("at")
    dealt = times.withColumn("own", own).withColumn("day", F.explode(F.array(own, F.date_add(own, 1))))
    last_day = Window.partitionBy("sensorID", "day").orderBy(_micros("at")).rangeBetween(1 - DAY_MICROS, 0)
    return (dealt.withColumns({"total": F.sum("value").over(last_day), "readings_of_day": F.sum("n").over(last_day)})
            .where("own = day").select("sensorID", "at", "day", "n", "total", "readings_of_day"))


def poor_air_episodes(readings: DataFrame, guideline: int = DUST_GUIDELINE) -> DataFrame:
    """Spells in which a sensor's mean over the last 24 hours stayed above the guideline.

    A spell ends at a time with a better mean, or when the sensor is silent for over a
    day.  Spells are found within each day first.  Only one that holds the first or last
    time of its day can go on in the next, so few rows are joined along a sensor.
    """
    within = Window.partitionBy("sensorID", "day").orderBy("at")
    poor = F.col("total") > guideline * F.col("readings_of_day")
    marked = day_means(readings).withColumn("poor", poor).withColumns({
        "run": F.count_if(~F.col("poor")).over(within), "opens": F.lag("at").over(within).isNull(),
        "closes": F.lead("at").over(within).isNull()})
    mean = F.col("total").cast("double") / F.col("readings_of_day")
    spells = marked.where("poor").groupBy("sensorID", "day", "run").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.sum("n").alias("readings"), F.max(mean).alias("peak"),
        F.bool_or("opens").alias("opens"), F.bool_or("closes").alias("closes"))
    along = Window.partitionBy("sensorID").orderBy("start")
    goes_on = F.col("opens") & F.lag("closes").over(along) & (_micros("start") - F.lag(_micros("end")).over(along) <= DAY_MICROS)
    outer = F.col("opens") | F.col("closes")
    joined = (spells.where(outer).withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("spell", F.sum("new").over(along)).groupBy("sensorID", "spell")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("readings").alias("readings"),
                   F.max("peak").alias("peak")))
    columns = ["sensorID", F.col("start").alias("episode_start"), F.col("end").alias("episode_end"), "readings",
               F.col("peak").alias("peak_mean")]
    return joined.select(*columns).unionByName(spells.where(~outer).select(*columns))


def thermal_lag(indoor: DataFrame, outdoor: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """How strongly each room's temperature follows the outdoor temperature of so many hours before.

    Takes hourly ``indoor`` (sensorID, hour, actual) and ``outdoor`` (hour, outdoor_celsius).
    Hours that lack either value make no pair.
    """
    lags = F.sequence(F.lit(0), F.lit(max_lag))
    earlier = (outdoor.where("outdoor_celsius is not null").select("outdoor_celsius", "hour", F.explode(lags).alias("lag"))
               .groupBy(F.expr("hour + make_dt_interval(0, lag)").alias("hour"))
               .agg(F.map_from_entries(F.collect_list(F.struct("lag", "outdoor_celsius"))).alias("earlier")))
    pairs = (indoor.join(earlier, "hour", "left").select("sensorID", "actual", "earlier", F.explode(lags).alias("lag_hours"))
             .withColumn("outside", F.try_element_at("earlier", F.col("lag_hours"))))
    inside = F.when(F.col("outside").isNotNull(), F.col("actual"))
    found = pairs.withColumn("inside", inside).groupBy("sensorID", "lag_hours").agg(
        F.count("inside").alias("pairs"),
        F.try_divide(F.covar_pop("inside", "outside"), F.stddev_pop("inside") * F.stddev_pop("outside")).alias("correlation"),
        *[(F.max(c) - F.min(c)).alias(f"{c}_span") for c in ("inside", "outside")])
    varied = (F.col("pairs") >= 3) & (F.col("inside_span") >= MIN_SPAN) & (F.col("outside_span") >= MIN_SPAN)
    return found.select("sensorID", "lag_hours", "pairs", F.when(varied, F.col("correlation")).alias("correlation"))


def calibration_drift(indoor: DataFrame) -> DataFrame:
    """How far each sensor is from the median of all sensors, and by how much that gap grows in 30 days.

    Takes the hourly ``indoor`` series (sensorID, hour, actual).
    """
    norm = indoor.groupBy("hour").agg(F.median("actual").alias("norm"))
    gaps = indoor.join(norm, "hour").select("sensorID", (F.col("actual") - F.col("norm")).alias("gap"),
                                            (_micros("hour") / F.lit(30 * DAY_MICROS)).alias("month"))
    slope = F.when(F.count("*") > 1, F.regr_slope("gap", "month"))
    return gaps.groupBy("sensorID").agg(F.count("*").alias("hours"), F.avg("gap").alias("mean_gap"), slope.alias("monthly_drift"))
