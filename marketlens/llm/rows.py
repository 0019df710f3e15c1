"""Helpers for rows with costly computed columns, shared with the listing layers."""

from marketlens.operators.rows import settled

__all__ = ["settled"]
