"""Audits of how daily merges affect production tables and the data issues they can mask."""
