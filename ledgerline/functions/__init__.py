"""Column expressions shared by the jobs."""

from ledgerline.functions import dates, ledger, money

__all__ = ["dates", "ledger", "money"]
