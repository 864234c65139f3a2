"""Supplier sustainability (ESG) scoring on Apache Spark.

``supplyscore.plans`` and ``supplyscore.streaming`` hold the jobs, each a
function of ``(spark, store_dir, ...)`` returning a DataFrame; ``operators``,
``functions`` and ``sources`` are the building blocks they are made of.
"""

__version__ = "0.1.0"
