"""tripflow: ride-hailing trip analytics on Spark.

The package turns the raw ``ride_created`` topic, landed trip tables, user
profile documents and vehicle registrations into validated, deduplicated
trips, dimensions and dashboard metrics.  Every job is a Spark DataFrame
plan (batch or Structured Streaming); nothing is collected to the driver.

Layout:

* ``sources``   -- table and topic readers/writers, seeded data generators
* ``functions`` -- column expressions (distance, time arithmetic, ids, VINs)
* ``operators`` -- DataFrame-to-DataFrame building blocks (decode, conform,
  dedupe, latest version, enrichment, interval sweeps, clustering)
* ``plans``     -- named jobs ``job(spark, root, ...) -> DataFrame`` that read
  the tables under ``root`` and compose operators
* ``streaming`` -- Structured Streaming jobs over the topic
"""

__version__ = "0.1.0"
