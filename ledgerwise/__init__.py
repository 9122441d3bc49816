"""Sales, inventory and purchasing analytics on Spark DataFrames.

The package is organised as:

* ``sources``   – declared schemas, table loading and snapshot table output;
* ``functions`` – small column helpers (calendar buckets, exact means);
* ``operators`` – reusable distributed operators (ordered scans, ranking,
  top-k, subtotals, pivots, approximate quantiles);
* ``plans``     – the reports and data jobs built from those operators;
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
