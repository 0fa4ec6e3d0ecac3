"""Seeded generators of the synthetic bronze tables and of booking events.

Every value is a hash draw of (seed, column, row id), so a row does not depend
on partitioning, task order or the total count, and a larger ``n`` keeps the
rows of a smaller one. Rows come from ``spark.range``, which splits the id space
across tasks; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions import columns as C

# Invented first names by gender and surnames for synthetic passengers.
MALE_FIRST_NAMES = ["Aldo", "Bram", "Caspar", "Dorian", "Emrys", "Fintan", "Gideon", "Hollis",
                    "Ivo", "Jory", "Kestrel", "Lucan", "Milo", "Nevin", "Orrin", "Pell"]
FEMALE_FIRST_NAMES = ["Anwen", "Briar", "Celia", "Delphine", "Elowen", "Fenna", "Greer",
                      "Hesper", "Isolde", "Junia", "Kerensa", "Liora", "Maren", "Nerys", "Orla",
                      "Perpetua"]
LAST_NAMES = ["Ashdown", "Blackwood", "Carrow", "Dunmore", "Eversley", "Fairbairn", "Glendower",
              "Hawthorne", "Ingleby", "Jessop", "Kilbride", "Lockhart", "Marchbank", "Northcote",
              "Ormsby", "Penhallow", "Quarrie", "Rainsford", "Sallow", "Thistlewood"]

# Nationalities a passenger can have (108 values).
NATIONALITIES = [
    "Afghan", "Albanian", "Algerian", "Andorran", "Angolan", "Argentine", "Armenian", "Australian",
    "Austrian", "Azerbaijani", "Bahraini", "Bangladeshi", "Belarusian", "Belgian", "Belizean",
    "Beninese", "Bolivian", "Bosnian", "Brazilian", "British", "Bruneian", "Bulgarian",
    "Burkinabe", "Burundian", "Cambodian", "Cameroonian", "Canadian", "Chadian", "Chilean",
    "Chinese", "Colombian", "Comorian", "Croatian", "Cuban", "Cypriot", "Czech", "Danish",
    "Djiboutian", "Dominican", "Dutch", "Ecuadorian", "Egyptian", "Eritrean", "Estonian",
    "Ethiopian", "Finnish", "French", "Gabonese", "Gambian", "Georgian", "German", "Ghanaian",
    "Greek", "Guatemalan", "Guinean", "Guyanese", "Haitian", "Honduran", "Hungarian", "Icelandic",
    "Indian", "Indonesian", "Irish", "Israeli", "Italian", "Japanese", "Jordanian", "Kazakh",
    "Kenyan", "Kyrgyz", "Laotian", "Latvian", "Lebanese", "Libyan", "Lithuanian", "Luxembourgish",
    "Malaysian", "Maldivian", "Maltese", "Mexican", "Moldovan", "Monegasque", "Mongolian",
    "Montenegrin", "Moroccan", "Nepali", "Nicaraguan", "Nigerian", "Norwegian", "Omani",
    "Peruvian", "Polish", "Portuguese", "Romanian", "Rwandan", "Salvadoran", "Samoan", "Serbian",
    "Slovak", "Spanish", "Surinamese", "Swedish", "Swiss", "Tajik", "Togolese", "Turkish",
    "Ukrainian", "Uzbek",
]

# Passenger loyalty tiers.
LOYALTY_STATUSES = ["Standard", "Bronze", "Silver", "Gold", "Platinum"]

# Payment methods, currency codes (38) and payment statuses.
PAYMENT_METHODS = ["VISA", "PAYPAL", "BANK", "CASH"]
CURRENCY_CODES = [
    "AED", "AMD", "ANG", "AUD", "AZN", "BGN", "BHD", "BOB", "BRL", "BWP", "CAD", "CHF", "CNY",
    "CRC", "CZK", "DKK", "DOP", "EUR", "GBP", "GEL", "GTQ", "ISK", "JOD", "JPY", "KES", "KWD",
    "KZT", "LKR", "MAD", "MUR", "NOK", "OMR", "PEN", "PLN", "QAR", "SEK", "USD", "UYU",
]
PAYMENT_STATUSES = ["PENDING", "CANCELLED", "ACCEPTED"]

# Ticket booking classes and fare types.
BOOKING_CLASSES = ["GUEST", "VIP", "MVP"]
FARE_TYPES = ["Economy", "Premium Economy", "Business", "First Class"]

# Flat booking event domains: statuses, genders and the two short name lists.
EVENT_STATUSES = ["Booked", "Confirmed", "Pending", "Cancelled"]
EVENT_GENDERS = ["M", "F"]
EVENT_FIRST_NAMES = ["Anwen", "Bram", "Celia", "Emrys", "Maren"]
EVENT_LAST_NAMES = ["Carrow", "Dunmore", "Ingleby", "Northcote", "Quarrie"]


def _ids(spark: SparkSession, start: int, n: int, name: str = "id") -> DataFrame:
    return spark.range(start, start + n).select(F.col("id").alias(name))


def generate_passengers(spark: SparkSession, n: int = 1000, seed: int = 42) -> DataFrame:
    """n passengers, ids 0..n-1, with a first name matching the drawn gender."""
    gender = C.pick(["MALE", "FEMALE"], seed, "gender", "id")
    first = F.when(gender == "MALE", C.pick(MALE_FIRST_NAMES, seed, "firstname", "id")) \
        .otherwise(C.pick(FEMALE_FIRST_NAMES, seed, "firstname", "id"))
    return _ids(spark, 0, n).select(
        "id", first.alias("firstname"), C.pick(LAST_NAMES, seed, "lastname", "id").alias("lastname"),
        gender.alias("gender"), C.draw_in_range(seed, "age", "id", 10, 120).cast("int").alias("age"),
        C.pick(NATIONALITIES, seed, "nationality", "id").alias("nationality"),
        C.pick(LOYALTY_STATUSES, seed, "loyalitystatus", "id").alias("loyalitystatus"),
        (F.pmod(C.draw(seed, "hascomplaints", "id"), F.lit(2)) == 1).alias("hascomplaints"))


def generate_payments(spark: SparkSession, n: int = 1000, seed: int = 42) -> DataFrame:
    """n payments, ids 0..n-1; no currency conversion."""
    return _ids(spark, 0, n).select(
        "id", C.pick(PAYMENT_METHODS, seed, "paymentmethod", "id").alias("paymentmethod"),
        C.pick(CURRENCY_CODES, seed, "currency", "id").alias("currency"),
        C.pick(PAYMENT_STATUSES, seed, "paymentstatus", "id").alias("paymentstatus"))


def generate_tickets(spark: SparkSession, n: int = 1000, seed: int = 42) -> DataFrame:
    """n tickets, ids 0..n-1, seat 1..90 and allowance 10..10000."""
    return _ids(spark, 0, n).select(
        "id", C.pick(BOOKING_CLASSES, seed, "bookingclass", "id").alias("bookingclass"),
        C.draw_in_range(seed, "seatnumber", "id", 1, 90).cast("int").alias("seatnumber"),
        C.pick(FARE_TYPES, seed, "faretype", "id").alias("faretype"),
        C.draw_in_range(seed, "baggageallowance", "id", 10, 10000).cast("int")
        .alias("baggageallowance"))


def generate_bookings(spark: SparkSession, n: int = 9999, seed: int = 42,
                      key_ranges: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """n bookings, ids 1..n, keys inside the given (lo, hi) ranges, measures independent."""
    ranges = {"passengerid": (0, 999), "flightid": (1, 10000), "ticketid": (0, 999),
              "paymentid": (0, 999), **(key_ranges or {})}

    def key(col: str):
        lo, hi = ranges[col]
        return C.draw_in_range(seed, col, "id", lo, hi).cast("long").alias(col)

    def measure(col: str, lo: int, hi: int):
        return C.draw_in_range(seed, col, "id", lo, hi).cast("int").alias(col)

    return _ids(spark, 1, n).select(
        "id", key("passengerid"), key("flightid"), key("ticketid"), key("paymentid"),
        measure("bookingdateid", 1, 365), measure("departuredateid", 1, 365),
        measure("basefareamount", 1, 2000), measure("netsalesamount", 1, 3000),
        measure("numberofbags", 1, 10), measure("totalweightkg", 10, 1000))


def _first_values(df: DataFrame, column: str, k: int, alias: str) -> DataFrame:
    """The k smallest distinct values of a small reference column, numbered 0..k-1.

    Reference files (carriers, airports) are a few hundred rows, so ranking them
    in one task is cheap.
    """
    distinct = df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()
    ranked = distinct.select(alias, (F.row_number().over(Window.orderBy(alias)) - 1).alias("_idx"))
    return ranked.where(F.col("_idx") < k)


def generate_booking_events(spark: SparkSession, carriers: DataFrame, airports: DataFrame,
                            n: int = 1000, start: str = "2015-01-01 00:00:00",
                            seed: int = 42) -> DataFrame:
    """n flat booking events in the producer's domains, booking ids 1..n.

    Carrier names are the five first AIRLINE names of ``carriers`` and airport
    codes the eight first IATA codes of ``airports``; origin and destination
    always differ.
    """
    names = _first_values(carriers, "AIRLINE", 5, "carrier_name")
    codes = _first_values(airports, "IATA_CODE", 8, "code")
    n_names = names.count()
    n_codes = codes.count()
    if n_names < 1 or n_codes < 2:
        raise ValueError("booking events need at least one carrier and two airports")
    base = _ids(spark, 1, n, "booking_id")
    origin_idx = F.pmod(C.draw(seed, "origin", "booking_id"), F.lit(n_codes))
    dest_idx = F.pmod(origin_idx + 1 + F.pmod(C.draw(seed, "destination", "booking_id"),
                                              F.lit(n_codes - 1)), F.lit(n_codes))
    event_time = F.timestamp_seconds(F.unix_timestamp(F.lit(start)) + F.col("booking_id"))
    departure = event_time + F.make_interval(
        hours=C.draw_in_range(seed, "departure_hours", "booking_id", 1, 24).cast("int"))
    drawn = base.select(
        "booking_id",
        C.draw_in_range(seed, "passenger_id", "booking_id", 10000, 99999).cast("int")
        .alias("passenger_id"),
        C.pick(EVENT_FIRST_NAMES, seed, "first_name", "booking_id").alias("first_name"),
        C.pick(EVENT_LAST_NAMES, seed, "last_name", "booking_id").alias("last_name"),
        C.pick(EVENT_GENDERS, seed, "gender", "booking_id").alias("gender"),
        C.draw_in_range(seed, "age", "booking_id", 18, 75).cast("int").alias("age"),
        C.draw_in_range(seed, "flight_digits", "booking_id", 100, 999).alias("_digits"),
        F.pmod(C.draw(seed, "carrier", "booking_id"), F.lit(n_names)).alias("_carrier"),
        origin_idx.alias("_origin"), dest_idx.alias("_dest"),
        C.pick(EVENT_STATUSES, seed, "flight_status", "booking_id").alias("flight_status"),
        event_time.alias("event_time"),
        F.date_format(departure, "yyyy-MM-dd HH:mm:ss").alias("scheduled_departure"))
    o = codes.select(F.col("_idx").alias("_origin"), F.col("code").alias("origin_airport_code"))
    d = codes.select(F.col("_idx").alias("_dest"), F.col("code").alias("destination_airport_code"))
    c = names.select(F.col("_idx").alias("_carrier"), "carrier_name")
    joined = (drawn.join(F.broadcast(c), "_carrier").join(F.broadcast(o), "_origin")
              .join(F.broadcast(d), "_dest"))
    return joined.select(
        F.col("booking_id").cast("int").alias("booking_id"), "passenger_id", "first_name",
        "last_name", "gender", "age", C.flight_code("carrier_name", "_digits").alias("flight_number"),
        "carrier_name", "origin_airport_code", "destination_airport_code", "scheduled_departure",
        "flight_status", "event_time")
