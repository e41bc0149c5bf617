"""Drill-down analyses that complement the four reports.

Each analysis first reduces the transfers with a partial aggregation. Window functions run only on
the aggregated result, so partition sizes are bounded by the date range, not by transfer volume.
"""
