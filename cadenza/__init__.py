"""cadenza: song-catalogue analytics on Apache Spark.

The package turns landed web pages and music-search responses into a ranked
catalogue of song standards, matches candidate recordings to those standards,
collapses reissues into a star schema and answers repertoire questions, all as
DataFrame jobs that Catalyst plans and Spark runs in parallel.

Layout:
    sources/    declared schemas and readers for the landed and raw tables
    functions/  reusable Column expressions and the small HTML scanning helper
    operators/  DataFrame -> DataFrame transformations, one per unit of work
    plans/      jobs that read a folder of tables, chain operators and write
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
