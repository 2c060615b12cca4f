"""dockline: bike-share station feed processing on Spark.

The library turns raw feed messages (whole-network snapshots of station status and
station information, in the GBFS and CityBikes v2 dialects, plus flat station records)
into station tables: decoded observations, enriched status, newest-per-station marts,
data-quality probe reports and monitoring metrics. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the same code
runs on batch tables and on Structured Streaming inputs.
"""

__version__ = "0.1.0"
