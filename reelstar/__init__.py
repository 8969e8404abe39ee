"""reelstar: a Spark warehouse for a film-rental shop.

It turns the shop's operational extracts into a star schema (four dimensions
and one transaction fact), keeps that star current with daily or streaming
merges, checks keys and columns, reports on revenue and customers, and fits
customer-activity classifiers with MLlib.  Everything runs as DataFrame, SQL
and Structured Streaming jobs, so the same code scales from a laptop to a
cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
