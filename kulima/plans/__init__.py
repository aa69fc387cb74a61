"""End-to-end jobs over a survey bundle folder, one function per job.

Every job has the signature ``job(spark, root) -> DataFrame`` where ``root`` is
the folder holding the bundle's Parquet tables.
"""
