"""Claim-severity analytics on Apache Spark.

``functions`` provides column expressions, ``sources`` reads and writes tables, ``operators`` provides
DataFrame transformations, and ``models`` trains and persists cost models. The jobs that combine them
are in ``plans`` (batch) and ``streaming``.
"""

__version__ = "0.1.0"
