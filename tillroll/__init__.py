"""tillroll: a Spark-native point-of-sale analytics engine.

Loads and validates raw product, customer, order and unit feeds; prices
order lines and totals orders; builds buyer and purchase reports; applies
product, order-line and stock change streams in commit order; and exports
nested per-customer JSON documents.  Everything is expressed as DataFrame
operations so Catalyst and AQE plan the work on any cluster size.
"""

__all__ = ["schemas"]
