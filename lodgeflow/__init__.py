"""lodgeflow: hotel booking and advertising analytics on Apache Spark.

The package is organised by role:

* ``sources``   - readers for raw tables and the booking event stream, and the
                  sinks that write results (append, upsert, partition rewrite).
* ``functions`` - ``Column -> Column`` helpers (surrogate keys, safe arithmetic,
                  histogram buckets, great-circle distance, URL parts).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: staging, ad
                  attribution, marts, data-quality checks, reshaping, event
                  validation, fraud scoring and warehouse summaries.
* ``plans``     - whole jobs over a folder of tables, each a function of
                  ``(spark, root)`` that returns a DataFrame.
* ``streaming`` - Structured Streaming consumers of the booking event stream.
"""

__version__ = "0.1.0"
