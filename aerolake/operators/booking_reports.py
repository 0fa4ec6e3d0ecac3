"""Reports over the booking fact and its dimensions.

Bookings are pre-aggregated by the dimension key before the join, so the join
and the final grouping see one row per key instead of one per booking, and a
hot key (one frequent passenger may hold a large share of bookings) is reduced
map-side. Dimension sides are left to adaptive execution: broadcast when their
measured size allows, sort-merge otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import columns as C


def _sum_long(c: str):
    return F.sum(F.col(c).cast("long"))


def booking_revenue_by_fare_type(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Bookings and fare revenue per fare type and booking class."""
    per_ticket = bookings.groupBy("ticketid").agg(
        F.count(F.lit(1)).alias("n"), _sum_long("basefareamount").alias("base"),
        _sum_long("netsalesamount").alias("net"))
    dim = tickets.select(F.col("id").alias("ticketid"), "faretype", "bookingclass")
    joined = per_ticket.join(dim, "ticketid", "left")
    return (joined.groupBy(F.col("faretype").alias("fare_type"),
                           F.col("bookingclass").alias("booking_class"))
            .agg(F.sum("n").alias("bookings"), F.sum("base").alias("base_fare_total"),
                 F.sum("net").alias("net_sales_total"))
            .withColumn("avg_net_sales", F.col("net_sales_total") / F.col("bookings")))


def loyalty_revenue_summary(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Bookings, distinct passengers and net sales per loyalty status.

    Pre-aggregating per passenger makes the distinct count a plain count of
    non-null passenger keys per status.
    """
    per_pax = bookings.groupBy("passengerid").agg(
        F.count(F.lit(1)).alias("n"), _sum_long("netsalesamount").alias("net"))
    dim = passengers.select(F.col("id").alias("passengerid"), "loyalitystatus")
    joined = per_pax.join(dim, "passengerid", "left")
    return joined.groupBy(F.col("loyalitystatus").alias("loyalty_status")).agg(
        F.sum("n").alias("bookings"), F.count("passengerid").alias("passengers"),
        F.sum("net").alias("net_sales_total"))


def payment_status_summary(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Bookings and net sales per payment method, upper-cased currency and status."""
    per_pay = bookings.groupBy("paymentid").agg(
        F.count(F.lit(1)).alias("n"), _sum_long("netsalesamount").alias("net"))
    dim = payments.select(F.col("id").alias("paymentid"), "paymentmethod",
                          F.upper("currency").alias("currency"), "paymentstatus")
    joined = per_pay.join(dim, "paymentid", "left")
    return joined.groupBy(F.col("paymentmethod").alias("payment_method"), "currency",
                          F.col("paymentstatus").alias("payment_status")).agg(
        F.sum("n").alias("bookings"), F.sum("net").alias("net_sales_total"))


def booking_lead_time_distribution(bookings: DataFrame) -> DataFrame:
    """Bookings and net sales per lead time in days (negative when booked after departure)."""
    return bookings.groupBy(
        (F.col("departuredateid") - F.col("bookingdateid")).alias("lead_days")).agg(
        F.count(F.lit(1)).alias("bookings"), _sum_long("netsalesamount").alias("net_sales_total"))


def orphan_booking_keys_audit(bookings: DataFrame, passengers: DataFrame, tickets: DataFrame,
                              payments: DataFrame, flight_count: int) -> DataFrame:
    """Bookings whose passenger, ticket, payment or flight key matches no dimension row.

    Each key is first reduced to (key, bookings) and left-joined with the
    dimension's distinct ids; flights are the dense ids 1..flight_count. The sum
    over all keys is the booking total, so no separate count is needed.
    """
    def audit(name: str, key: str, dim: DataFrame | None) -> DataFrame:
        per_key = bookings.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        if dim is None:
            found = (F.col("k") >= 1) & (F.col("k") <= F.lit(flight_count))
            flagged = per_key.withColumn("_found", F.coalesce(found, F.lit(False)))
        else:
            ids = (dim.select(F.col("id").alias("k")).where(F.col("k").isNotNull()).distinct()
                   .withColumn("_found", F.lit(True)))
            flagged = per_key.join(ids, "k", "left").withColumn(
                "_found", F.coalesce("_found", F.lit(False)))
        return flagged.agg(
            F.coalesce(F.sum(F.when(~F.col("_found"), F.col("n"))), F.lit(0)).alias("orphan_bookings"),
            F.count(F.when(~F.col("_found"), F.coalesce(F.col("k"), F.lit(-1)))).alias("missing_keys"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_bookings"),
        ).select(F.lit(name).alias("dimension"), "orphan_bookings", "missing_keys", "total_bookings")

    parts = [audit("passenger", "passengerid", passengers), audit("ticket", "ticketid", tickets),
             audit("payment", "paymentid", payments), audit("flight", "flightid", None)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", F.col("orphan_bookings").cast("long").alias("orphan_bookings"),
                      F.col("missing_keys").cast("long").alias("missing_keys"),
                      F.col("total_bookings").cast("long").alias("total_bookings"))


def booking_duplicates_report(bookings: DataFrame) -> DataFrame:
    """Booking ids seen more than once, with copies and distinct versions (null equals null)."""
    cols = bookings.columns
    per_version = bookings.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    return (per_version.groupBy("id").agg(F.sum("c").alias("copies"),
                                          F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1).select("id", "copies", "versions"))


def frequent_flyers_top(bookings: DataFrame, passengers: DataFrame, k: int = 20) -> DataFrame:
    """The k passengers with the most bookings (ties by id), with full names."""
    per_pax = bookings.groupBy(F.col("passengerid").alias("passenger_id")).agg(
        F.count(F.lit(1)).alias("bookings"), _sum_long("netsalesamount").alias("net_sales_total"))
    order = [F.col("bookings").desc(), F.col("passenger_id").asc_nulls_last()]
    top = per_pax.orderBy(*order).limit(k)
    names = (passengers.select(F.col("id").alias("passenger_id"),
                               C.full_name("firstname", "lastname").alias("full_name"))
             .join(top.select("passenger_id"), "passenger_id", "left_semi"))
    # Only the k chosen ids meet the passenger table; ids repeated there keep the first name.
    names = names.groupBy("passenger_id").agg(F.min("full_name").alias("full_name"))
    return (top.join(names, "passenger_id", "left")
            .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "passenger_id",
                    "full_name", "bookings", "net_sales_total"))


def approx_daily_unique_passengers(bookings: DataFrame) -> DataFrame:
    """Per departure day: bookings and approximately how many passengers.

    One HyperLogLog sketch per day and task is shuffled, however many passengers
    there are. With 2**14 registers its standard error is below 1%.
    """
    passengers = F.hll_sketch_estimate(F.hll_sketch_agg("passengerid", F.lit(14)))
    return bookings.groupBy(F.col("departuredateid").alias("departure_date_id")).agg(
        F.count(F.lit(1)).alias("bookings"), F.coalesce(passengers, F.lit(0)).alias("approx_passengers"))


def daily_booking_volume(bookings: DataFrame, year: int = 2015) -> DataFrame:
    """Bookings, sales and bags per booking day of the year."""
    return (bookings.groupBy(F.col("bookingdateid").alias("booking_date_id")).agg(
        F.count(F.lit(1)).alias("bookings"), _sum_long("basefareamount").alias("base_fare_total"),
        _sum_long("netsalesamount").alias("net_sales_total"),
        F.coalesce(_sum_long("numberofbags"), F.lit(0).cast("long")).alias("bags_total"))
        .select("booking_date_id", C.date_from_day_id("booking_date_id", year).alias("booking_date"),
                "bookings", "base_fare_total", "net_sales_total", "bags_total"))


def booking_flight_enrichment(gold_bookings: DataFrame, gold_flights: DataFrame,
                              gold_passengers: DataFrame, gold_tickets: DataFrame,
                              gold_payments: DataFrame, gold_dates: DataFrame) -> DataFrame:
    """Each gold booking with its flight, passenger, ticket, payment and departure date.

    Dimension ids are unique, so the left joins keep every booking exactly once.
    Nothing stands between the joins and their shuffles, which lets adaptive
    execution split the key of a passenger with very many bookings.
    """
    flights = gold_flights.select(F.col("id").alias("flight_id"), "origin_airport", "destination_airport",
                                  "carrier_code", "scheduled_departure")
    pax = gold_passengers.select(F.col("id").alias("passenger_id"), "full_name", "loyality_status")
    tix = gold_tickets.select(F.col("id").alias("ticket_id"), "fare_type", "booking_class")
    pay = gold_payments.select(F.col("id").alias("payment_id"), "payment_method", "currency")
    dates = gold_dates.select(F.col("id").alias("departure_date_id"),
                              F.col("calender_date").alias("departure_date"))
    b = gold_bookings.select(F.col("id").alias("booking_id"), "passenger_id", "flight_id",
                             "ticket_id", "payment_id", "departure_date_id", "net_sales_amount")
    out = (b.join(flights, "flight_id", "left").join(pax, "passenger_id", "left")
           .join(tix, "ticket_id", "left").join(pay, "payment_id", "left")
           .join(F.broadcast(dates), "departure_date_id", "left"))
    return out.select("booking_id", "origin_airport", "destination_airport", "carrier_code",
                      "scheduled_departure", "full_name", "loyality_status", "fare_type",
                      "booking_class", "payment_method", "currency", "departure_date",
                      "net_sales_amount")
