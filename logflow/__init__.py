"""logflow: log and clickstream analytics on Spark DataFrames, Spark SQL and Structured Streaming.

The package is organised by role:

* ``logflow.sources``   - raw table schemas, parsing of the five text log formats with quarantine,
  text / JSON / catalog-table input and output, Kafka and socket stream readers.
* ``logflow.functions`` - column expressions shared by every job (field splitting, strict number
  and date parsing, hash buckets, UTC dates).
* ``logflow.operators`` - reusable DataFrame -> DataFrame operators (optional filter lists,
  top-n per group, size-checked broadcast joins, cogroup, value lists from pre-counted values,
  repeatable sampling).
* ``logflow.plans``     - the batch jobs: word counts, device traffic, search keywords, students,
  ad blacklist, news-site reports and feed audits.
* ``logflow.streaming`` - the streaming jobs: windowed news metrics, hot keywords, blacklist
  filtering and exactly-once archives.
"""

__all__ = ["session"]
