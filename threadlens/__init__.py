"""threadlens: forum-post analytics on Spark.

Raw listing captures and exports of discussion-forum posts are landed,
merged, deduplicated, tagged against an issue taxonomy, enriched with the
product model, year and mileage named in the text, checked for quality and
published as analysis views.  Every step is a DataFrame transformation, so
Catalyst plans the whole chain and the work spreads over the cluster.

Sub-packages:

* ``functions`` - Column expressions (text folding, keyword tagging, regex
  extraction, term splitting, UTC calendar helpers).
* ``operators`` - DataFrame -> DataFrame operators (cleaning, merging,
  deduplication, snapshot upserts, label routing, aggregations, quality
  checks, clustering, approximate statistics, models).
* ``sources`` - readers and writers (listing captures, CSV export, layer
  tables, views).
* ``plans`` - the named jobs: each takes ``(spark, root)`` where ``root`` is
  a folder of Parquet tables, and returns a DataFrame.
* ``streaming`` - incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
