"""shopflow: a Spark library for an online shop's data.

It validates and loads product catalogs, searches products and categories,
prices and records orders in bulk, replays payment, pickup and delivery events
in batch or as a stream, settles payouts between shop and courier, maintains
account tables, and reports order history and sales statistics.

Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["schema", "session"]
