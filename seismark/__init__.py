"""Seismic event analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` and ``models`` transform DataFrames, and
``sources`` reads and writes them. ``jobs`` and ``streaming`` run them against an event store, and
``plans`` combines all of these into named queries over captured tables. Importing the package does
not start a Spark session.
"""

__version__ = "0.1.0"
