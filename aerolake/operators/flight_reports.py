"""Reports over the raw flights file.

Every report is a single aggregation whose partial (map-side) step runs before
the shuffle, so a hot airport or carrier only adds rows to a partial aggregate,
never a hot task. Only the columns a report needs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions import columns as C


def _clean(c: str):
    return C.nan_to_null(F.col(c))


def carrier_delay_summary(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier: flights, cancellations, diversions, mean delay, share over 10 minutes."""
    dep = _clean("DEPARTURE_DELAY")
    per_code = flights.groupBy(F.col("AIRLINE").alias("carrier_code")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("CANCELLED") == 1, 1)).alias("cancelled"),
        F.count(F.when(F.col("DIVERTED") == 1, 1)).alias("diverted"),
        F.avg(dep).alias("avg_departure_delay"),
        F.avg(F.when(dep.isNotNull(), (dep > 10).cast("double"))).alias("delayed_share"),
    )
    names = carriers.select(F.col("IATA_CODE").alias("carrier_code"),
                            F.col("AIRLINE").alias("carrier_name"))
    # carriers is a fixed reference file of a few rows.
    return per_code.join(F.broadcast(names), "carrier_code", "left").select(
        "carrier_code", "carrier_name", "flights", "cancelled", "diverted",
        "avg_departure_delay", "delayed_share")


def airport_monthly_departure_delays(flights: DataFrame) -> DataFrame:
    """Per origin airport and month: departures, departures over 10 minutes late, mean delay."""
    dep = _clean("DEPARTURE_DELAY")
    return flights.groupBy(F.col("ORIGIN_AIRPORT").alias("origin_airport"),
                           F.col("YEAR").alias("year"), F.col("MONTH").alias("month")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(F.when(dep > 10, 1)).alias("delayed_departures"),
        F.avg(dep).alias("avg_departure_delay"))


def route_performance(flights: DataFrame) -> DataFrame:
    """Per directed route: flights, cancellations, mean distance, mean arrival delay."""
    return flights.groupBy(F.col("ORIGIN_AIRPORT").alias("origin_airport"),
                           F.col("DESTINATION_AIRPORT").alias("destination_airport")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("CANCELLED") == 1, 1)).alias("cancelled"),
        F.avg("DISTANCE").alias("avg_distance"),
        F.avg(_clean("ARRIVAL_DELAY")).alias("avg_arrival_delay"))


def cancellation_reasons_by_month(flights: DataFrame) -> DataFrame:
    """Cancellations per month and reason with the month's cancellation rate.

    One aggregation by (year, month, reason) carries both the cancelled count
    and all rows of the group; the month total is a window over that small
    result, partitioned by month.
    """
    cancelled = F.col("CANCELLED") == 1
    reason = F.when(cancelled, F.col("CANCELLATION_REASON"))
    per = flights.groupBy(F.col("YEAR").alias("year"), F.col("MONTH").alias("month"),
                          reason.alias("cancellation_reason"),
                          F.coalesce(cancelled, F.lit(False)).alias("_c")).agg(
        F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("year", "month")
    with_total = per.withColumn("month_flights", F.sum("n").over(month))
    return with_total.where("_c").select(
        "year", "month", "cancellation_reason", F.col("n").alias("cancellations"),
        "month_flights", (F.col("n") / F.col("month_flights")).alias("cancel_rate"))


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Per carrier: rows with any recorded cause and minutes summed per cause."""
    causes = [_clean(c) for c in schemas.DELAY_CAUSE_COLUMNS]
    any_cause = F.lit(False)
    for c in causes:
        any_cause = any_cause | c.isNotNull()
    names = ["air_system_minutes", "security_minutes", "airline_minutes",
             "late_aircraft_minutes", "weather_minutes"]
    return flights.groupBy(F.col("AIRLINE").alias("carrier_code")).agg(
        F.count(F.when(any_cause, 1)).alias("flights_with_causes"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(n) for c, n in zip(causes, names)])


def completed(flights: DataFrame) -> DataFrame:
    return flights.where(C.is_completed_flight("CANCELLED", "DIVERTED"))


def hourly_delay_profile(flights: DataFrame) -> DataFrame:
    """Completed flights by scheduled hour: flights, mean delay, share over 10 minutes."""
    dep = _clean("DEPARTURE_DELAY")
    return completed(flights).groupBy(C.dep_hour("SCHEDULED_DEPARTURE").alias("dep_hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(dep).alias("avg_departure_delay"),
        F.avg(F.when(dep.isNotNull(), (dep > 10).cast("double"))).alias("delayed_share"))


def top_delayed_routes(flights: DataFrame, k: int = 10, min_flights: int = 50) -> DataFrame:
    """The k routes with the highest mean departure delay among routes with enough flights.

    The route aggregate is distributed; only the top k rows are taken, with a
    bounded ordered take, before ranking.
    """
    dep = _clean("DEPARTURE_DELAY")
    routes = (completed(flights).where(dep.isNotNull())
              .groupBy(F.col("ORIGIN_AIRPORT").alias("origin_airport"),
                       F.col("DESTINATION_AIRPORT").alias("destination_airport"))
              .agg(F.count(F.lit(1)).alias("flights"), F.avg(dep).alias("avg_departure_delay"))
              .where(F.col("flights") >= min_flights))
    order = [F.col("avg_departure_delay").desc(), F.col("origin_airport").asc_nulls_last(),
             F.col("destination_airport").asc_nulls_last()]
    top = routes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "origin_airport", "destination_airport", "flights", "avg_departure_delay")


def early_arrival_rate_daily(flights: DataFrame) -> DataFrame:
    """Per flight date: flights, known arrivals, early arrivals and their share."""
    arr = _clean("ARRIVAL_DELAY")
    d = C.flight_date("YEAR", "MONTH", "DAY")
    per = flights.where(d.isNotNull()).groupBy(d.alias("flight_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(arr).alias("known_arrivals"),
        F.count(F.when(arr < 0, 1)).alias("early_arrivals"))
    return per.withColumn("early_share", F.when(F.col("known_arrivals") > 0,
                                                F.col("early_arrivals") / F.col("known_arrivals")))


def tail_number_utilization(flights: DataFrame) -> DataFrame:
    """Per trimmed tail number of flown legs: legs, miles, active days, first and last date."""
    d = C.flight_date("YEAR", "MONTH", "DAY")
    legs = flights.where(F.col("TAIL_NUMBER").isNotNull()
                         & ~F.coalesce(F.col("CANCELLED") == 1, F.lit(False)))
    tail = F.btrim(F.col("TAIL_NUMBER"), F.lit(" "))
    return legs.groupBy(tail.alias("tail_number")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("DISTANCE").cast("long").alias("miles"),
        F.count_distinct(d).alias("active_days"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def flight_quality_profile(flights: DataFrame) -> DataFrame:
    """Per column of the flights file: rows, nulls and NaNs, from one pass over the data."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in schemas.FLIGHT_LEGS.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
        if f.dataType.typeName() == "double":
            aggs.append(F.count(F.when(F.isnan(f.name), 1)).alias(f"x_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"x_{f.name}"))
    one = flights.agg(*aggs)
    # Unpivot the single aggregate row into one row per column.
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                 F.col(f"n_{f.name}").alias("nulls"),
                                 F.col(f"x_{f.name}").alias("nans"))
                        for f in schemas.FLIGHT_LEGS.fields])
    return one.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        "column_name", "rows", "nulls", "nans")


def flight_repeat_audit(flights: DataFrame) -> DataFrame:
    """Per flight date: rows, distinct rows over all 31 columns, and repeated rows.

    Exact copies are first collapsed by a distributed distinct on all columns
    (NaN compares equal to NaN in Spark grouping), then counted per date.
    """
    d = C.flight_date("YEAR", "MONTH", "DAY")
    cols = [f.name for f in schemas.FLIGHT_LEGS.fields]
    per_row = flights.where(d.isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy(C.flight_date("YEAR", "MONTH", "DAY").alias("flight_date"))
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def approx_delay_percentiles_by_carrier(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per carrier: exact count and approximate 50th, 90th and 99th delay percentiles.

    ``percentile_approx`` keeps a bounded sketch per carrier and merges sketches
    across partitions, so a dominant carrier never gathers its rows in one task.
    """
    dep = _clean("DEPARTURE_DELAY")
    q = F.percentile_approx(dep, [0.5, 0.9, 0.99], accuracy)
    return (completed(flights).where(dep.isNotNull())
            .groupBy(F.col("AIRLINE").alias("carrier_code"))
            .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
            .select("carrier_code", "flights", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
