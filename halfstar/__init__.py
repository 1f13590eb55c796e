"""halfstar: rating analytics on Spark DataFrames.

The library loads rating logs and title catalogues, makes reproducible
stratified splits, profiles users, items and genres, and fits, tunes and
scores an additive model of item, user, genre and release-year effects.
Every operator takes and returns DataFrames; the jobs in ``halfstar.plans``
compose them and write the tables they share to a workspace folder.
"""

__version__ = "0.1.0"
