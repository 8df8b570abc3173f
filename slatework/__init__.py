"""slatework: Spark-native cleaning and analysis of tabular records.

The package is organised by role:

* ``sources``   – reading the raw tables with declared schemas, catalog helpers
                  (namespaces, typed tables, stored tables, views).
* ``functions`` – column expressions (count parsing, percentages, address
                  splitting, string helpers).
* ``operators`` – reusable relational building blocks (extremes per group,
                  as-of joins, running totals, deduplication, table changes,
                  connected components, quarantine splits).
* ``plans``     – the analyses and jobs for the four workloads: app catalogue,
                  epidemic reports, restaurant loyalty and property sales.
* ``streaming`` – Structured Streaming ingestion, running totals and
                  incremental merges.
* ``models``    – Spark ML fits and forecasts over the same tables.

Analyses are lazy: they take DataFrames (or a session and a data folder) and
return a DataFrame.  Jobs that store tables, run streams or fit models run
Spark actions, but bring nothing to the Spark driver beyond fixed-size
summaries (counts, model coefficients).
"""

__version__ = "0.1.0"
