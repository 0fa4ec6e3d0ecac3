"""Departure-delay models with pyspark.ml: encoding, training, registry and scoring."""
