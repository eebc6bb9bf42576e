"""Jobs over the project's tables.

Each public function named after a job takes ``(spark, data_dir)`` — a
SparkSession and the folder holding the tables as ``<name>.parquet`` — and
returns a DataFrame.  The building blocks live in ``sentiflow.operators``.
"""
