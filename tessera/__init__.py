"""tessera: retail, customer and time-series analytics as Spark jobs.

Every job is a function from DataFrames to a DataFrame, planned by Catalyst.
Sub-packages:

- ``sources``: table readers, versioned and append sinks, JDBC, web fetches.
- ``functions``: column expressions (text normalisation, calendars, JSON
  payload schemas, unit conversions).
- ``operators``: reusable DataFrame operators (latest row per key, top-k with
  ties, running and rolling windows, gap filling, audits, sketches, baskets).
- ``plans``: the domain jobs (bakery sales, Customer 360, death register,
  weather, table audits), each with a ``run_*`` entry taking
  ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
