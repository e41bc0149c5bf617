"""Approximate aggregations using bounded-size sketches, and deterministic sampling."""
