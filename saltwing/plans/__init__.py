"""Predefined jobs over a dataset, grouped by topic.

Each job takes a Spark session and the directory containing the dataset's exports, and returns a DataFrame. Jobs write
any tables or models to a new directory under `spark.checkpoint.dir` and never modify the exports. If a job can be
expressed in plain SQL, the equivalent query is stored alongside it under the same name.
"""
