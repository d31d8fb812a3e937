"""pairscore: collocation finding over dated 2-gram corpora, written as Spark jobs.

A collocation is an ordered word pair that occurs together more often than
chance predicts.  The package reads raw 2-gram corpus lines, drops malformed
lines and stop words, counts pairs per time group (a decade by default),
scores them with normalized pointwise mutual information (NPMI) and selects
them by an absolute and a relative threshold.  Every step is a function from
DataFrame to DataFrame built from Spark built-ins, so Catalyst and adaptive
execution plan the work.
"""

from pairscore.plans.run import CollocationRun, find_collocations, run_collocations

__all__ = ["CollocationRun", "find_collocations", "run_collocations"]
