"""shelfwise: retail sales analytics on Apache Spark.

Loads daily store sales with their side tables (stores, tickets, oil price,
holiday calendar), profiles and cleans them, joins them into one wide table
and answers business questions over it, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
