"""Operators of a training-data pipeline over text documents, web pages and
embedding vectors.  Each module holds one operator with its general interface
and a job `(spark, folder) -> DataFrame` that applies it to a whole table."""
