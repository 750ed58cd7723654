"""adspark: marketing analytics on Spark.

Loads ad-platform reports incrementally, normalizes them to one schema and
currency, attributes CRM orders to campaigns, and maintains a daily table of
spend against orders, revenue and customers through repeatable keyed upserts.
"""

__version__ = "0.1.0"
