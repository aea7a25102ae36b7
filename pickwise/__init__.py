"""pickwise: product-rating analytics and recommendations on Spark.

The package turns raw catalog feeds, rating uploads and application logs into
typed tables, computes popularity statistics, trains and tunes ALS factor
models, derives top products per user and similar products per product, and
keeps per-user recommendation lists fresh as rating events stream in.

Layout:

* ``functions``  column expressions shared by every job (parsing, time, vectors, lists)
* ``sources``    readers and writers for raw text, logs and stored tables
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      the batch jobs, each runnable on its own with paths as arguments
* ``streaming``  Structured Streaming jobs over the application log
"""

__version__ = "0.1.0"
