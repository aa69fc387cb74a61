"""kulima: smallholder-farm survey analytics on Apache Spark.

The package cleans raw household-survey exports, converts local units, rolls
repeat groups up to one row per respondent, derives productivity, cost and
income indicators, describes and quality-checks the results, aligns codebooks
across survey cases, links respondents between rounds and draws reproducible
samples.  Every step is a DataFrame -> DataFrame (or Column -> Column)
function so that many survey cases run in one distributed job.

Layout:
    functions  Column expressions (parsing, units, keys, null rules).
    operators  Reusable DataFrame operators (column sets, joins, ranking and
               order within groups, row repairs).
    sources    Table schemas, readers and writers (many bundles at once,
               staged text, deliveries, intake with quarantine).
    streaming  Incremental jobs (harvest totals stream, latest-submission upsert).
    plans      End-to-end jobs over a folder of tables, one function per job.
"""

__version__ = "0.1.0"
