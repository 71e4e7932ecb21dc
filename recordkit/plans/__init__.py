"""Named jobs over the complaint, death-cause, user and index tables.

Each job takes the Spark session and the folder holding the input Parquet tables and returns a
DataFrame. Jobs that store tables also take an optional ``work_dir`` (shared storage); without it
they use a fresh folder under the session's ``spark.checkpoint.dir``.
"""
