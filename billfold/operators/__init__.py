"""DataFrame -> DataFrame operators of the ledger engine."""
