"""tollgate: taxi-trip loading, modelling and reporting jobs on Spark DataFrames."""

__version__ = "0.1.0"
