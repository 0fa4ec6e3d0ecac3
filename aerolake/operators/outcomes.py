"""What really happened to flights, beside their bookings, predictions and aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import columns as C
from aerolake.operators.features import completed_flights


def disrupted_bookings(bookings: DataFrame, gold_flights: DataFrame) -> DataFrame:
    """Per carrier and outcome of the flight: bookings, distinct passengers and sales."""
    is_true = lambda flag: F.coalesce(F.col(flag), F.lit(False))
    outcome = (F.when(is_true("cancelled"), "cancelled").when(is_true("diverted"), "diverted")
               .when(F.col("departure_delay") > 10, "delayed").otherwise("on_time"))
    flights = gold_flights.select(F.col("id").alias("flightid"), "carrier_code", "carrier_name",
                                  outcome.alias("outcome"))
    # First per passenger, so that a frequent one is reduced before the distinct count.
    each = (bookings.join(flights, "flightid", "left")
            .groupBy("carrier_code", "carrier_name", F.coalesce("outcome", F.lit("unknown")).alias("outcome"), "passengerid")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("netsalesamount").cast("long")).alias("sales")))
    return each.groupBy("carrier_code", "carrier_name", "outcome").agg(
        F.sum("n").alias("bookings"), F.count("passengerid").alias("passengers"), F.sum("sales").alias("net_sales_total"))


def prediction_history(predictions: DataFrame, gold_flights: DataFrame) -> DataFrame:
    """Each different prediction once, with the delay that its flight really had, if it was flown."""
    happened = completed_flights(gold_flights).select(
        F.col("id").alias("flight_id"), "carrier_name", C.delay_label("departure_delay").alias("is_delayed"),
        F.col("departure_delay").alias("delay_minutes"))
    columns = ["flight_id", "model_version", "prediction_delay_probability", "predicted_delay_minutes"]
    return predictions.select(*columns).distinct().join(happened, "flight_id", "left")


def model_drift(history: DataFrame, training_log: DataFrame) -> DataFrame:
    """Per model version: accuracy and error on the flights it scored, and those logged at its training."""
    known = F.col("is_delayed").isNotNull()
    right = ((F.col("prediction_delay_probability") > 0.5) == (F.col("is_delayed") == 1)).cast("double")
    scored = history.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("predictions"), F.count("is_delayed").alias("judged"),
        F.avg(F.when(known, right)).alias("accuracy"),
        F.avg(F.when(known, F.abs(F.col("predicted_delay_minutes") - F.col("delay_minutes")))).alias("mae"))
    newest = Window.partitionBy("model_version").orderBy(
        *[F.col(c).desc_nulls_last() for c in ("training_timestamp", "accuracy", "mae")])
    logged = (training_log.withColumn("nth", F.row_number().over(newest)).where("nth = 1")
              .select("model_version", F.col("accuracy").alias("logged_accuracy"), F.col("mae").alias("logged_mae")))
    return scored.join(logged, "model_version", "left").select(
        "model_version", "predictions", "judged", "accuracy", "logged_accuracy", "mae", "logged_mae")


def aircraft_rotations(gold_flights: DataFrame) -> DataFrame:
    """Each flown flight with the flight that its aircraft made before."""
    flown = completed_flights(gold_flights).withColumn("tail_number", F.btrim("tail_number")).where("tail_number <> ''")
    chain = Window.partitionBy("tail_number").orderBy(*rotation_order())
    return flown.select(
        F.col("id").alias("flight_id"), "tail_number", "carrier_name", "departure_delay",
        F.lag("id").over(chain).alias("previous_flight_id"), F.lag("arrival_delay").over(chain).alias("inbound_delay"),
        (F.lag("destination_airport").over(chain) == F.col("origin_airport")).alias("station_match"))


def score_calibration(history: DataFrame, parts: int = 10, cells: int = 4096) -> DataFrame:
    """Per model version and tenth of its scores: how many of the flights were really delayed.

    ``history`` is that of :func:`prediction_history`; only flights with a known outcome
    count. A row's tenth follows from the share of the version's rows with a strictly
    smaller probability, so equal ones are never split. Equal probabilities are folded first,
    then ranked within ``cells`` ranges of probability, each of which starts after the rows
    of lower ones; so no version is ranked in one task.
    """
    p = F.col("prediction_delay_probability")
    cell = F.when(F.isnan(p), cells + 1).otherwise(F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)) * cells))
    folded = (history.where("is_delayed IS NOT NULL").groupBy("model_version", p.alias("p"), cell.cast("int").alias("cell"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("is_delayed").alias("late")))
    lower = Window.partitionBy("version").orderBy("cell_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (folded.groupBy(F.col("model_version").alias("version"), F.col("cell").alias("cell_of")).agg(F.sum("n").alias("rows"))
              .select("version", "cell_of", F.coalesce(F.sum("rows").over(lower), F.lit(0)).alias("before"),
                      F.sum("rows").over(Window.partitionBy("version")).alias("total")))
    smaller = Window.partitionBy("model_version", "cell").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    rank = F.col("before") + F.coalesce(F.col("within"), F.lit(0))
    ranked = (folded.withColumn("within", F.sum("n").over(smaller))
              .join(starts, F.col("model_version").eqNullSafe(F.col("version")) & F.col("cell").eqNullSafe(F.col("cell_of")))
              .withColumn("decile", (F.floor(rank * parts / F.col("total")) + 1).cast("int")))
    return ranked.groupBy("model_version", "decile").agg(
        F.sum("n").alias("predictions"), F.sum("late").alias("delayed"), (F.sum("late") / F.sum("n")).alias("delayed_share"),
        (F.sum(F.col("p") * F.col("n")) / F.sum("n")).alias("mean_probability"),
        F.min("p").alias("lowest_probability"), F.max("p").alias("highest_probability"))


def rotation_order() -> list[str]:
    """The order of one aircraft's flights."""
    return ["year", "month", "day", "scheduled_departure", "id"]


def late_aircraft_chains(gold_flights: DataFrame) -> DataFrame:
    """Runs of flights that were late because their aircraft was, under the flight that began each.

    A flight with minutes lost to a late aircraft joins the chain of the aircraft's flight
    before it; any other begins one. Only chains with such a flight are returned.
    """
    flown = completed_flights(gold_flights).withColumn("tail_number", F.btrim("tail_number")).where("tail_number <> ''")
    order = Window.partitionBy("tail_number").orderBy(*rotation_order())
    affected = F.col("late_aircraft_delay") > 0
    begins = ~affected | F.lag("id").over(order).isNull()
    chains = flown.withColumn("affected", affected).withColumn("begins", begins.cast("int")).withColumn(
        "chain", F.sum("begins").over(order))
    place = F.struct(*rotation_order())
    of_root = F.struct(*rotation_order(), "carrier_name", "origin_airport", "arrival_delay")
    return (chains.groupBy("tail_number", "chain").agg(
        F.min(of_root).alias("root"), F.count(F.when(F.col("affected"), 1)).alias("affected_flights"),
        F.sum(F.when(F.col("affected"), F.col("late_aircraft_delay"))).alias("late_minutes"), F.max(place).alias("last"))
        .where("affected_flights > 0")
        .select(F.col("root.id").alias("root_flight_id"), "tail_number", "root.carrier_name", "root.origin_airport",
                "root.arrival_delay", "affected_flights", "late_minutes", F.col("last.id").alias("last_flight_id")))


def missing_weather(gold_flights: DataFrame, gold_weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin airports and days with completed flights but no weather, with what a request needs.

    Flights are counted first, so only one row for each airport and day is joined.
    ``airports`` is a fixed reference file, so it is broadcast.
    """
    number = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    day = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    flown = (completed_flights(gold_flights).where("date_id IS NOT NULL")
             .groupBy("origin_airport", "date_id", day.alias("date_key")).agg(F.count(F.lit(1)).alias("flights")))
    known = gold_weather.select(F.col("airport_iata").alias("origin_airport"), "date_id")
    places = airports.select(F.col("IATA_CODE").alias("origin_airport"), F.col("LATITUDE").alias("latitude"),
                             F.col("LONGITUDE").alias("longitude"))
    return (flown.join(known, ["origin_airport", "date_id"], "left_anti").join(F.broadcast(places), "origin_airport", "left")
            .select(F.col("origin_airport").alias("airport_code"), "date_key", "latitude", "longitude",
                    (number("latitude") & number("longitude")).alias("can_request"), "flights"))


CUBE = ["carrier_code", "departure_month", "booking_class", "loyality_status"]


def booking_cube(gold_bookings: DataFrame, gold_flights: DataFrame, gold_tickets: DataFrame,
                 gold_passengers: DataFrame) -> DataFrame:
    """Bookings, passengers and sales for every combination of four dimensions, with all subtotals.

    ``grouped_by`` names the dimensions of a row; the others are null in it. Bookings are
    folded by dimensions and passenger before they are repeated for the 16 combinations.
    """
    month = F.month(C.date_from_day_id("departure_date_id"))
    each = (gold_bookings.select("flight_id", "ticket_id", "passenger_id", "net_sales_amount", month.alias("departure_month"))
            .join(gold_flights.select(F.col("id").alias("flight_id"), "carrier_code"), "flight_id", "left")
            .join(gold_tickets.select(F.col("id").alias("ticket_id"), "booking_class"), "ticket_id", "left")
            .join(gold_passengers.select(F.col("id").alias("passenger_id"), "loyality_status"), "passenger_id", "left")
            .groupBy(*CUBE, "passenger_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("net_sales_amount").cast("long")).alias("sales")))
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in CUBE])
    return each.cube(*CUBE).agg(
        names.alias("grouped_by"), F.sum("n").alias("bookings"), F.count_distinct("passenger_id").alias("passengers"),
        F.sum("sales").alias("net_sales_total")).select("grouped_by", *CUBE, "bookings", "passengers", "net_sales_total")
