"""sellerlens: marketplace seller-growth analytics on Apache Spark.

Every analysis is a lazy DataFrame-to-DataFrame function over three tables
(sellers, order headers and order items), plus a status change feed and raw
upload files. Catalyst plans the work; the Spark driver only plans and schedules it.

Layout:
    sources/    table schemas, loading, CSV upload parsing, report sinks
    functions/  exact decimal helpers, rule tables, distributed exact tiles
    operators/  the analyses: RFM tiering, growth, business insights,
                data quality, change feed, approximate statistics, models
    plans/      ready-to-run queries taking (spark, data_dir) and write jobs
    streaming/  Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
