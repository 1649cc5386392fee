"""tidemark: dimensional models built from append-only change records, on Spark.

The package turns raw landing tables (several rows per business key, never
updated) into type 2 histories, point-in-time interval facts, dimensions with
dense surrogate keys and reports, for three domains: HR, finance and general
reference data.  Everything is expressed with the DataFrame API so that
Catalyst plans it and the work spreads over the cluster.

Layout:

* ``sources``   declared raw schemas, reading, ingest, versioned storage
* ``functions`` column expressions shared by the models (hashing, text, dates)
* ``operators`` reusable DataFrame operators (dedup, SCD2, as-of joins, keys)
* ``plans``     the domain models composed from the operators
* ``streaming`` incremental, late-arrival and streaming refresh of the marts
* ``jobs``      runnable jobs taking ``(spark, root)``, one per published query
"""

__version__ = "0.1.0"
