"""dayfold: daily export ingestion, change tracking and everyday SQL work on Spark.

The package is organised by role:

* ``sources``   – table loaders with explicit schemas, landed JSON envelopes,
                  the export manifest, bronze landing and delimited text tables.
* ``operators`` – DataFrame -> DataFrame building blocks: nested-data flattening,
                  shortage keys, change detection, the star schema, data-quality
                  checks, table rewrites and skew-safe global windows.
* ``functions`` – Column -> Column helpers for the string, math, date/time and
                  conditional function families, with NULL-on-invalid guards.
* ``plans``     – named jobs that read a data-set folder and return a DataFrame.
* ``streaming`` – Structured Streaming jobs that land files incrementally.
"""

__version__ = "0.1.0"
