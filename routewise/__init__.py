"""Payment routing analytics on Spark.

Card payment attempts are loaded, cleaned and deduplicated, profiled, annotated
with retry chains in file order, turned into model features, used to train
success-probability trees with Spark MLlib, and priced under every provider of a
fee schedule to find the cheapest route.  Every step is a function from
DataFrames to DataFrames, so Catalyst plans the whole job.
"""

__all__ = ["schema"]
