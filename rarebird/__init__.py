"""rarebird: Spark-native operators for finding rare events in labelled tables.

The library balances classes, scales features, makes reproducible splits,
trains and tunes Spark ML classifiers, computes confusion metrics, summarizes
repeated trials, picks winning configurations and evaluates majority-vote
ensembles.  Every operator takes and returns DataFrames; row-level work stays
on the executors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
