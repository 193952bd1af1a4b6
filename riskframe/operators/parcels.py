"""How parcels move between stations, from their scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.relational import previous_value


def _clock_seconds(time: Column) -> Column:
    """Seconds on a clock without zones: every day has 24 hours."""
    return F.unix_date(F.to_date(time)) * F.lit(86400) + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def station_leg_times(scans: DataFrame) -> DataFrame:
    """Legs, parcels and hours (mean, median, 0.9 quantile) from each station to the next.

    ``scans`` has one row per parcel and time.  Scans without a parcel or station are left
    out.  A leg joins two consecutive scans at different stations.  The quantiles are exact;
    they keep one counter for each different number of seconds.
    """
    known = scans.where("order_id != '' and stationName != ''").select(
        "order_id", "time", F.struct(F.col("stationName").alias("station"), _clock_seconds(F.col("time")).alias("second")).alias("scan"))
    pairs = previous_value(known, "order_id", ["time"], "scan", "before")
    hours = (F.col("scan.second") - F.col("before.second")) / F.lit(3600.0)
    legs = pairs.where(F.col("before.station") != F.col("scan.station")).select(
        F.col("before.station").alias("from_station"), F.col("scan.station").alias("to_station"), "order_id", hours.alias("hours"))
    summary = legs.groupBy("from_station", "to_station").agg(
        F.count("*").alias("legs"), F.count_distinct("order_id").alias("parcels"), F.avg("hours").alias("mean_hours"),
        F.percentile("hours", [0.5, 0.9]).alias("q"))
    return summary.select("from_station", "to_station", "legs", "parcels", "mean_hours",
                          F.col("q")[0].alias("median_hours"), F.col("q")[1].alias("p90_hours"))
