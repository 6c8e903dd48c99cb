"""Customer analytics and segmentation on Spark.

The package turns raw retail invoice lines into cleaned sales and cancellation
stages, per-customer recency / frequency / spend features, exploratory revenue
reports, a PCA + k-means segmentation with its diagnostics, segment profiles,
and a saved model that scores new customers in batch or as a stream.

Layout:

* ``sources``   - declared schemas, table readers, stage and model storage
* ``functions`` - reusable column expressions
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - named jobs that read tables from a folder and return a result
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
