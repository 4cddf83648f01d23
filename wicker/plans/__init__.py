"""Named jobs and queries. Every query is a function ``(spark, data_dir) -> DataFrame`` that reads
the input tables of ``data_dir``; jobs additionally take input and output paths and publish their
results as new versions of the output folder."""
