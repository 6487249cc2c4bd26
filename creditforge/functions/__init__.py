"""Column expressions that decode the bank's raw values.

All of them use built-in Spark expressions. Invalid input returns null instead of raising an error,
regardless of ANSI mode, and results are independent of the session time zone.
"""
