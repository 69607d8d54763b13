"""DataFrame -> DataFrame operators over the ledger."""
