"""retailcast: retail demand forecasting and price optimisation on Spark.

The package turns raw retail extracts (sale lines, stores, products,
customers and the ids to forecast) into typed dimensions, a wide feature
table, training grains, seasonal price curves, per-segment sales models
and price scenarios.  Every stage is a DataFrame transformation, so the
same code runs on a laptop and on a large cluster.

Layout:

* ``sources``   -- declared schemas, readers and writers of the raw extracts.
* ``functions`` -- column expressions (dates, calendar, ids, prices, curves).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- incremental and streaming maintenance of derived tables.
"""

__version__ = "0.1.0"
