"""Generic DataFrame operators with no ledger-specific logic."""
