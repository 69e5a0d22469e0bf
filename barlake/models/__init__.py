"""Statistical models fitted on the data lake.

Spark aggregates the data into each model's sufficient statistics. Only these are collected to the driver, and their
size is bounded by the number of days or a fixed grid, regardless of the number of instruments or trades.
"""
