"""Rating analytics on Spark.

Load rating logs and movie catalogs, profile them, cut repeatable stratified
holdouts, fit additive effect models with shrinkage, tune the shared penalty and
score models by root mean squared error. Every job is a DataFrame plan, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.9"
