"""Saldo: a bank ledger warehouse on Spark, from CSV ingestion to the monthly trial balance."""

from saldo.periods import Period
from saldo.rules import Rules
from saldo.sources.folder import TableFolder
from saldo.sources.warehouse import Warehouse

__all__ = ["Period", "Rules", "TableFolder", "Warehouse"]
