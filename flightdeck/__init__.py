"""flightdeck: airline on-time analytics on PySpark.

The library answers two questions about delivered flight records, at any
scale Spark can reach:

* which carriers accumulated the most arrival delay in each month, and
* which airports see the most night take-offs and landings over the summer,

and exposes every step behind those reports (text and CSV ingestion,
cleaning of raw fields, time-of-day filters, aggregation, joins, per-group
and global top-k, sharded text and CSV export, streaming upkeep) as
reusable ``DataFrame -> DataFrame`` functions and ``Column`` expressions.

Layout:

``flightdeck.functions``  Column expressions: parsing raw text, predicates, formats.
``flightdeck.sources``    Readers for tables, delivered text/CSV files, and sinks.
``flightdeck.operators``  DataFrame operators: delays, movements, ranking, joins.
``flightdeck.plans``      Complete report jobs over a folder of tables.
``flightdeck.streaming``  Structured Streaming versions of the reports.
"""
