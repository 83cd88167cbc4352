"""Time-series and tabular analytics as plain PySpark functions.

``functions`` build column expressions, ``operators`` transform DataFrames, ``sources`` read and
write tables, and ``plans`` and ``streaming`` contain the built-in batch and streaming jobs.
"""

__version__ = "0.1.0"
