"""Curated tables for analysts: enriched, deduplicated, merged or incrementally maintained."""
