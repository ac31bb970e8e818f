"""lakeshore: Spark jobs for a paged-API creature-catalog data lake.

The library turns a staging log of fetched API pages and documents into a flat
table, lands it as Parquet and CSV page files, registers the lake in the Spark
catalog, normalises the six measures, labels every row's weakest and strongest
measure, and publishes frequency reports.

Layout:
  functions/  column expressions (JSON decoding, CSV records, measure labels)
  operators/  DataFrame -> DataFrame transforms with column names as parameters
  sources/    readers and writers of the lake's files and catalog
  plans/      the jobs, each a function of (spark, root) over the lake's tables
  streaming/  Structured Streaming forms of the document jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
