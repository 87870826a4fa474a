"""cardlens: card-propensity modelling and model monitoring on Spark.

The package checks and engineers customer features, trains and compares
binary classifiers, evaluates and explains their scores, profiles the best
prospects, detects drift between a baseline and served traffic, decides when
to retrain, and aggregates serving telemetry.  Every job is a DataFrame plan
(or an MLlib fit) so that it scales with the cluster.

Layout:

* ``sources``   - table readers with declared schemas, request and capture parsing
* ``functions`` - column expressions (safe ratios, statistical tails, labels)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - the runnable jobs, each a function of ``(spark, tables_dir)``
* ``streaming`` - Structured Streaming versions of the serving and drift jobs
"""

__version__ = "0.1.0"
