"""End-to-end jobs. Each public job takes ``(spark, source_dir)``: the folder
holding the raw input tables. Jobs that store tables write under the session's
warehouse root and return what they stored, read back."""
