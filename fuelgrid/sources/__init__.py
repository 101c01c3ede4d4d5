"""Readers for the raw exports and writers for the layered tables."""

from fuelgrid.sources.registry import RAW_TABLES, read_raw, read_raw_tables

__all__ = ["RAW_TABLES", "read_raw", "read_raw_tables"]
