"""Table readers and writers: the landed ledger, branch CSV exports, till feed, incremental loads."""
