"""Incremental maintenance of the lake while raw objects land (Structured Streaming)."""

from marketlens.streaming.refresh import run_incremental_refresh

__all__ = ["run_incremental_refresh"]
