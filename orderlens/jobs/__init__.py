"""Runnable jobs: each takes a SparkSession and the folder of raw export tables and returns the
job's result as a DataFrame. Jobs that publish tables write them below ``spark.checkpoint.dir``
and return what they wrote, read back."""
