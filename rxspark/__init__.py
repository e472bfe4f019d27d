"""rxspark: drug-utilization and adverse-event analytics as Spark jobs.

Modules:

- ``functions``: column expressions (number parsing, name rules, unit conversion, Soundex).
- ``sources``: readers and writers (Parquet tables, delimited files, archives, JDBC, JSON).
- ``operators``: DataFrame-to-DataFrame building blocks (latest versions, profiling,
  cleaning, statistics, neighbour search).
- ``plans``: the jobs users run, each a function of a table folder.
- ``ml``: feature pipelines, classifiers and their evaluation.
- ``streaming``: Structured Streaming jobs.
"""

__version__ = "0.1.0"
