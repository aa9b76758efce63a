"""ledgerline: a Spark-native card-payment warehouse with type 2 history and fraud rules.

The package splits daily transaction feeds into a day-partitioned fact table and
four dimensions (terminals, cards, accounts, clients), keeps each dimension as a
type 2 slowly changing history, and reports four fraud patterns.  Every job is a
DataFrame plan; I/O sits at the edges (``sources`` and ``plans.warehouse``).
"""

from ledgerline.schemas import OPEN, DimensionSpec

__all__ = ["OPEN", "DimensionSpec"]
