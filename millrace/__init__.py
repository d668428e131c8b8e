"""millrace: machine-learning, text-feature, recommendation and stream-counting jobs on Spark.

Every operator takes and returns Spark DataFrames. Heavy work runs on the cluster through
Spark SQL, MLlib and Structured Streaming; only model-sized results ever reach the driver.

Subpackages:

- ``sources``: typed readers and ingest jobs for raw line tables (with quarantine).
- ``functions``: Column-level building blocks (parsing, keyed hashing, tokenisers, vectors).
- ``operators``: feature encoders, text features, classifiers, clustering, metrics, tuning,
  recommendation and pattern mining.
- ``plans``: end-to-end jobs bound to named input tables in a folder.
- ``streaming``: message-stream sources, exactly-once landing and per-batch word counts.
"""

__version__ = "0.1.0"
