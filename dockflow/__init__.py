"""Warehouse receiving analytics on Spark: bookings, received quantities and unload times."""

__version__ = "0.2.0"
