"""shopsight: real-time e-commerce analytics on Spark.

The package turns app logs and order change records into daily active device
tables, order value series, coupon-abuse alerts and sales reports. Every
operator is a ``DataFrame -> DataFrame`` function that works on batch tables
and on Structured Streaming alike; reading and writing stay at the edges
(``shopsight.sources``), and ``shopsight.plans`` wires operators into named
jobs that take ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
