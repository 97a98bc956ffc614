"""Named jobs. Each takes ``(spark, base_dir, **parameters)``, reads the stored
tables under ``base_dir`` and returns the job's result as a DataFrame."""

# The clock time dashboard and history jobs answer for unless told otherwise.
DEFAULT_AS_OF = "2024-03-31T00:00:00+00:00"
