"""wicker: batch and streaming jobs over delimited text lines, keyed sparse tables and call records.

Every job is written with the Spark DataFrame API so that Catalyst plans it and the work is
partitioned, shuffled and spilled by Spark. The package is organised as:

- ``functions``: column expressions (tokenising, field validation, lenient dates, row keys).
- ``sources``: readers for line tables and text folders, parsers for the delimited formats,
  and versioned, atomically published table folders.
- ``operators``: reusable DataFrame -> DataFrame building blocks (aggregations, keyed-table
  merges and scans, graph algorithms, global ordering, top-k).
- ``plans``: the named jobs and queries, each a function of ``(spark, data_dir)``.
- ``streaming``: the incremental versions of the jobs on Structured Streaming.
- ``ml``: learned jobs (age prediction, subscriber clustering, link prediction).
- ``jobs``: the command-line entry point, ``python -m wicker.jobs <job> --input ... --output ...``.
"""

__version__ = "0.1.0"
