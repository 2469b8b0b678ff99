"""Named jobs: ``job(spark, root, **params) -> DataFrame`` over the tables in ``root``."""
