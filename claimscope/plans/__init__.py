"""Batch jobs.

Every job takes a SparkSession and a ``source`` (the directory or catalog database containing the input tables)
and returns a DataFrame. Jobs that persist data also take ``output_dir``, the target warehouse, which defaults
to a new directory under ``spark.checkpoint.dir``. A warehouse can be the source of a downstream job.

Categories are always compared exactly as entered, and nulls form their own group. Where a job can be expressed
in plain SQL, the reference query is in an adjacent ``<job>.sql`` file, and tests check the job against it.
"""
