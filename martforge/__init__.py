"""Dimensional analytics for marketplace data on Spark.

Raw shop extracts (users, merchants, products, carts, cart items, orders, order
lines and payment attempts) become a star schema with hashed keys and type-2
history, which rolls up into revenue, funnel, hourly and payment-health marts,
named metrics and data-quality checks. Every step is a plain DataFrame function
that Spark plans and runs; nothing is computed on the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
