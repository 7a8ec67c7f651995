"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables, and returns the job's result as a DataFrame.  Jobs that store tables
write them under the session's shared folder (``spark.checkpoint.dir``)."""
