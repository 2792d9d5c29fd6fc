"""Gleaner: collect, tabulate, profile, filter, reconcile and report tables on Spark.

Every public function takes and returns Spark DataFrames (or Columns) so that
jobs compose with ``DataFrame.transform`` and Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
