"""Ledger business rules that can be configured per bank."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Parameters of the mart and report jobs.

    ``default_rate`` is the fallback for a currency with no valid, non-null rate, such as the rouble itself; if None,
    that currency's rouble amounts are null. ``rouble_codes`` are the currency codes of accounts reported in the
    ``_rub`` columns. ``ledger_digits`` is the length of the account number prefix that identifies the ledger account.
    """

    default_rate: Decimal | None = Decimal(1)
    rouble_codes: tuple[str, ...] = ("643", "810")
    ledger_digits: int = 5

    def __post_init__(self) -> None:
        if self.ledger_digits < 1:
            raise ValueError("a ledger account has at least one digit")


STANDARD_RULES = Rules()
