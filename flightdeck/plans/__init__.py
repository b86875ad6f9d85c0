"""Complete report jobs.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``flight_records``, ``flight_lines``, ``airport_records``,
``delay_subtotals``) and returns a DataFrame; jobs that write files take
their output paths as arguments. Next to most jobs sits a SQL text stating
the same result for DuckDB over the same tables, used as a test oracle.
"""
