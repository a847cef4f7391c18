"""Column expressions that classify accounts by type, number and currency code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.rules import STANDARD_RULES

# Account type codes. Both letters are Cyrillic; a Latin "A" does not match an active account.
ACTIVE = "А"
PASSIVE = "П"

ROUBLE_CODES = STANDARD_RULES.rouble_codes
LEDGER_DIGITS = STANDARD_RULES.ledger_digits


def is_active(char_type: str = "char_type") -> Column:
    return F.col(char_type) == ACTIVE


def signed_amount(net_debit: Column, char_type: str = "char_type") -> Column:
    """Return the balance change for debits minus credits. Debits increase active accounts and decrease all others."""
    return F.when(is_active(char_type), net_debit).otherwise(-net_debit)


def is_rouble(
    currency_code: str = "currency_code", codes: Sequence[str] = ROUBLE_CODES
) -> Column:
    return F.col(currency_code).isin(*codes)


def currency_class(
    currency_code: str = "currency_code", codes: Sequence[str] = ROUBLE_CODES
) -> Column:
    """Return ``RUB`` for rouble accounts and ``VAL`` for foreign-currency accounts."""
    return F.when(is_rouble(currency_code, codes), "RUB").otherwise("VAL")


def ledger_prefix(
    account_number: str = "account_number", digits: int = LEDGER_DIGITS
) -> Column:
    """Extract the ledger account prefix as a string, without validating it."""
    return F.substring(account_number, 1, digits)


def ledger_number(
    account_number: str = "account_number", digits: int = LEDGER_DIGITS
) -> Column:
    """Return the numeric chart-of-accounts key, or null unless the account number starts with ``digits`` digits."""
    has_valid_prefix = F.col(account_number).rlike(rf"\A[0-9]{{{digits}}}")
    return F.when(
        has_valid_prefix, ledger_prefix(account_number, digits).try_cast("bigint")
    )
