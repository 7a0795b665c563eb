"""tillstock: retail stock analytics on Spark.

Nightly ERP and point-of-sale extracts land as staging tables.  tillstock
conforms them with version-aware and change-aware upserts, builds dimensions
and facts with stable surrogate keys, resolves effective-dated prices and
reports stock on hand, availability, valuation, ageing and weekly sales for
every SKU and location.  Every job is a DataFrame plan; Catalyst and the
adaptive executor choose the physical strategy.
"""

from tillstock.config import Settings

__all__ = ["Settings"]
