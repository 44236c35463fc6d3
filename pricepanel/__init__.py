"""pricepanel: seasonality, volatility and co-movement analytics over daily price histories, on Spark.

Raw per-asset price files from many feeds are cleaned into one typed feature table (one row per
feed, asset and day) and analysed with DataFrame transformations built from Spark built-ins.
"""

from pricepanel.operators.features import build_features

__all__ = ["build_features"]
