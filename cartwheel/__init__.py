"""cartwheel: customer analytics for subscription retail, built on Spark.

The package turns raw order exports of one or more shops into pseudonymised
order lines, product and customer tables, profiles of those tables, k-means
customer segments and their scores, and a subscription campaign that proposes
personalised delivery plans and tracks them in a ledger.

Every operator is a ``DataFrame -> DataFrame`` transformation written with the
Spark SQL / DataFrame API (plus MLlib for the k-means fit). ``store`` leads
every key, so one plan serves any number of shops.

Layout:

- ``sources``: typed readers for the tables and writers for results and
  versioned snapshots.
- ``functions``: column expressions (parsing, whole-day intervals, weekday
  names, rounding, proposal text).
- ``operators``: the batch operators (orders, customers, products, features,
  profiling, segments, ledger, proposals).
- ``plans``: end-to-end jobs that read tables from a folder, run operators and
  write their results.
- ``streaming``: Structured Streaming versions of ingest and running tables.
"""

__version__ = "0.1.0"
