"""tradeflow: market-trade ingestion and reporting on Spark.

Raw feed frames are validated and turned into trade messages on a trade topic;
topic records are decoded, keyed by asset and exchange-time text, and kept in a
last-write-wins trade table; reports (average price, total size and per-symbol
views) run as Spark SQL over the current rows of that table.

The same DataFrame-to-DataFrame operators serve batch backfills and Structured
Streaming jobs.  Sub-packages:

* ``functions``  -- column expressions: JSON field typing, number coercion,
  strict instants, row keys, cell byte codecs.
* ``operators``  -- DataFrame operators: feed and topic validation, rejects,
  latest-per-key, reports, cell import/export.
* ``sources``    -- readers and writers: landed feed frames, topic records,
  the trade store and the catalog.
* ``plans``      -- whole batch jobs built from the operators.
* ``streaming``  -- the continuous versions of those jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
