"""Readers for transfer tables and the date-partitioned store of daily files."""
