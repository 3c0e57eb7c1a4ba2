"""clickscope: e-commerce clickstream analytics on Spark DataFrames.

The library answers a web shop's traffic, landing-page, funnel, experiment and
profit questions from raw tables of sessions, pageviews, orders, order lines,
refunds and products.  Every analysis is a lazy DataFrame built from Spark's
own operators, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans the shuffles.
"""

from clickscope.sources.tables import Clickstream, read_table

__all__ = ["Clickstream", "read_table"]
