"""tieout: reconcile a double-entry ledger with a bank settlement feed on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``tieout.operators`` validates raw legs and records, rolls them up, matches
  them by transaction id, classifies breaks and summarises the money at risk;
* ``tieout.sources`` reads and writes the landing tables, CSV deliveries and
  report files;
* ``tieout.plans`` chains the operators into the jobs a data team runs;
* ``tieout.streaming`` keeps the same results current as rows stream in.
"""

from tieout.schemas import BREAK_TYPES, TOLERANCE

__all__ = ["BREAK_TYPES", "TOLERANCE"]
