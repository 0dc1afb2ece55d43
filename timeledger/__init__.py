"""timeledger: organisation-wide time-tracking analytics on Apache Spark.

Typed shorthand lines, CSV timesheets, calendar exports and timer events are
turned into one validated ledger of time facts; the ledger is reported as
weekly timecards (with overhead hours reallocated pro rata), work-mode
shares, daily logs and deep-work progress; and diverged copies of a ledger
are reconciled.  Every operator is a DataFrame-in, DataFrame-out function
over all owners and all periods at once.
"""

from timeledger.model import Ledger, Policy

__all__ = ["Ledger", "Policy"]
__version__ = "0.1.0"
