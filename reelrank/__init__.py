"""reelrank: recommendation analytics on Spark.

Loads member, film and rating tables, profiles and cleans them, builds title
term vectors, makes repeatable training and test splits, trains and stores
matrix-factorisation models, ranks films for members, finds similar films and
members, and measures models with regression and ranking metrics.  Every job is
a DataFrame plan that Spark partitions and shuffles; see README.md.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
