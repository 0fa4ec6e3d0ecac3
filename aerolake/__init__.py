"""aerolake: an airline-operations warehouse built on PySpark.

Raw flight legs, airports, carriers, weather replies, generated passengers,
tickets, payments and bookings are loaded into a bronze layer, cleaned into a
silver and gold star schema, published to the Spark catalog, used to train and
apply departure-delay models, and reported on. Booking events from a broker
topic are landed with Structured Streaming.

Every operator is a function over DataFrames; paths, seeds and clocks are
arguments. Sub-packages:

- ``functions``  column expressions (scalar rules shared by many jobs)
- ``sources``    readers and writers: Parquet inputs, CSV, JDBC, catalog, HTTP
- ``operators``  DataFrame -> DataFrame steps: conforming, joins, keys, reports
- ``streaming``  decoding and landing of broker events
- ``ml``         feature encoding, delay models, model registry
- ``plans``      end-to-end jobs that compose the above over an input folder
"""

__version__ = "0.1.0"
