"""depotline: analysis-ready tables for a delivery and fulfilment business, built on Spark.

The package turns replicated operational tables (orders, order items, customers,
addresses, appointments, shipments, packages and support tickets) into
denormalised tables, links support tickets to orders, and keeps the tables
current with keyed upserts in batch or Structured Streaming.

Layout:

* ``sources``   - declared schemas, table access and table writers
* ``functions`` - column expressions for cleaning text, units and times
* ``operators`` - DataFrame operators: liveness, lookups, nesting, linking, upserts
* ``plans``     - the jobs: marts, staging results, reports and refreshes
* ``streaming`` - Structured Streaming refresh of the maintained tables
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
