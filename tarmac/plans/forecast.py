"""Arrival delays forecast before the day of the flight, from schedule and recent history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.history import trailing_means
from tarmac.operators.linear import fit_linear
from tarmac.schema import LABEL
from tarmac.session import stored

MEANS = {"Origin": "origin_mean", "Dest": "dest_mean", "UniqueCarrier": "carrier_mean"}
SCHEDULE = ["CRSDepTime", "CRSArrTime", "CRSElapsedTime", "Distance", "Month", "DayOfWeek"]


def flight_day() -> Column:
    """The flight date as a day number, null where Year, Month and DayofMonth are no real date."""
    within = F.col("Year").between(1, 9999) & F.col("Month").between(1, 12) & F.col("DayofMonth").between(1, 31)
    first = F.make_date(F.when(within, F.col("Year")), F.when(within, F.col("Month")), F.lit(1))
    date = F.date_add(first, F.when(within, F.col("DayofMonth") - 1))
    return F.when(F.month(date) == F.col("Month"), F.unix_date(date))


def forecast_delays(clean: DataFrame, later: DataFrame) -> DataFrame:
    """`later` with the mean delays of its airports and carrier before the day of the flight, and a forecast.

    Both tables have landed_at, and both make up the history: the 90 days before a
    flight's date, as far as they had landed when that date began in UTC. The model is
    fitted on `clean`. Rows without a real date or without history are left out.
    """
    both = clean.withColumn("_later", F.lit(False)).unionByName(later.withColumn("_later", F.lit(True)))
    landed = F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000)).cast("int")
    dated = stored(both.withColumns({"_day": flight_day(), "_landed": landed}).where(F.col("_day").isNotNull()), "dated")
    known = stored(trailing_means(dated, LABEL, MEANS, "_day", "_landed"), "known")
    model = fit_linear(known.where(~F.col("_later")), SCHEDULE + list(MEANS.values()), LABEL)
    return known.where("_later").select(*later.columns, *MEANS.values(), model.predict().alias("forecast"))
