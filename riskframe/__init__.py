"""riskframe: credit-default modelling and parcel-scan ingest as Spark jobs.

Subpackages:

* ``sources``   - readers and writers: credit tables, CSV exports, scan drop folders,
                  partitioned append, upsert, typed stage files.
* ``functions`` - column expressions shared by the operators (null-safe ratios, flags,
                  delinquency levels, seeded hash split).
* ``operators`` - DataFrame -> DataFrame building blocks: cleaning, encoding, feature
                  builders, rollups, profiling, binning and weight of evidence,
                  selection, metrics, models and tree explanations.
* ``plans``     - end-to-end jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming versions of the drop-folder loaders.
"""

__version__ = "0.1.0"
