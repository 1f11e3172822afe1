"""feedsmith: batch and streaming ETL and data-quality building blocks on Spark.

Every operator is a plain function over DataFrames, so steps compose with
``DataFrame.transform`` and stay inside Catalyst: filters and column choices
reach the Parquet scan, aggregates combine map-side, and joins are planned
(and re-planned at run time by adaptive execution) by Spark itself.

Subpackages:

* ``functions``  column expressions (null flags, text forms, strict number parsing)
* ``sources``    readers and writers, including raw landed JSON-lines and CSV lines
* ``operators``  generic table operators (model, rules, profiles, joins, layout)
* ``plans``      the card-feed banking job built from those operators
* ``streaming``  incremental and Structured Streaming versions of the job
"""

__version__ = "0.1.0"
