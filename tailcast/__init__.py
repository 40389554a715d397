"""tailcast: Spark-native analytics for store tables with a heavy-tailed sales target.

The library profiles a monthly sales amount by band and category, ranks the
features that correlate with it, segments stores and categories with k-means,
classifies stores into amount bands and combines out-of-fold regressors by
gating, blending and stacking so that high amounts are not under-predicted.

Layout:

* ``sources``   readers and writers: the clean store table, the score log,
                band schemes, CSV and workbook folders, partitioned sinks.
* ``functions`` column expressions: bands, safe correlation, losses, hashes.
* ``operators`` ``DataFrame -> DataFrame`` operators and model fitting.
* ``streaming`` Structured Streaming jobs over the score log and store exports.
* ``plans``     ready-made jobs binding operators to the store tables; each
                takes ``(spark, table_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
