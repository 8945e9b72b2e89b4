"""roadflow: road-traffic analytics on Spark.

Turns per-frame object detections from many cameras into vehicle counts and
periodic snapshot rows, and answers questions about the resulting traffic log in
batch and on streams: period summaries, peak hours, trends, congestion levels,
alerts, feed health, clusters and short-range forecasts.

Modules:

- ``schemas``: explicit Spark schemas for every table.
- ``sources``: readers and writers (Parquet tables, CSV log, JDBC, topic
  messages, lake layout, frame images).
- ``functions``: column expressions shared by the operators.
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``streaming``: Structured Streaming jobs.
- ``plans``: jobs that bind a folder of tables to the operators; run any of them
  with ``python -m roadflow <job> <tables_dir>``.
"""

__version__ = "0.1.0"
