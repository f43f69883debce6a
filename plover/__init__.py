"""plover: batch and streaming analytics for ad-click logs, user profiles,
a student register and a text corpus, written on Spark's DataFrame and SQL APIs.

Sub-packages:

- ``sources``   readers: Parquet tables, text, JSON, JDBC, value lists.
- ``sinks``     writers: text, tables, JDBC, per-partition callbacks.
- ``functions`` column expressions: click-log parsing, word splitting,
                JSON profile validation and field binding.
- ``operators`` composable DataFrame operators: projections, joins, keyed
                aggregates, set operations, sorting, top-k, layout, sampling.
- ``plans``     the jobs themselves, one function per report or table.
- ``streaming`` Structured Streaming versions of the ingest and report jobs.
"""

__version__ = "0.1.0"
