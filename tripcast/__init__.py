"""tripcast: destination prediction features and models on Spark.

Turns a table of user accounts and a log of their web requests into cleaned
attributes, calendar features, indicator and count encodings, per-user device
rankings, model-ready matrices and ranked destination predictions.

Subpackages:

* ``sources``   -- table loading, declared schemas, CSV ingest and sinks,
  versioned keyed tables for idempotent upserts.
* ``functions`` -- column expressions (date parsing, floored day gaps, slugs).
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleaning, encoders,
  device ranking, folds, top-k, profiling, boosted trees).
* ``plans``     -- the named jobs, each a function of ``(spark, folder)``.
* ``streaming`` -- incremental versions of the session and sign-up jobs.
"""

__version__ = "0.1.0"
