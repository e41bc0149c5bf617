"""Reusable DataFrame transformations used to build the reports and analyses."""
