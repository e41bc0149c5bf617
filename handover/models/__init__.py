"""Predictive models trained on historical transfers.

Training is an aggregation and scoring is a join, so neither the rows nor the list of practices has
to fit on one machine. Every model is fitted on rows before a split date and applied to the rest.
"""
