"""Credit-risk analytics for a retail bank, written as Spark jobs.

``functions`` provides column expressions, ``operators`` provides generic DataFrame transformations,
``sources`` reads and writes tables, and ``plans`` and ``streaming`` compose them into the bank's
batch and streaming jobs.
"""

__version__ = "0.1.0"
