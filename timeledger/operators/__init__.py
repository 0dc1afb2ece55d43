"""DataFrame operators of the ledger: entries, codes, reports, calendar, timers, reconciliation."""
