"""gridspark: power-market analytics on Apache Spark.

Raw market feeds (prices, production forecasts, CO2 intensity, private
consumption, weather and gas payloads, prediction receipts) are merged into
keyed tables, rolled up, queried for market questions, turned into forecast
features and models, and composed into daily briefings.  Every job is a
DataFrame plan that covers all zones and days at once.
"""

__version__ = "0.1.0"
