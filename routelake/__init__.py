"""routelake: air-route analytics on Spark.

Lands raw airport and flight CSVs (loose or zipped) as cleaned Parquet tables,
joins every flight to its origin and destination airports to build the fact
table, and answers the traffic, airline, airport and price questions of the
route dashboard, in batch or as streams.
"""

__version__ = "0.1.0"
