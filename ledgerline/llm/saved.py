"""Intermediate tables in the session's shared folder."""

from ledgerline.saved import saved

__all__ = ["saved"]
