"""Graph analyses with practices as nodes and record transfers as edges.

Transfers are first aggregated to one weighted edge per pair of practices. The algorithms iterate
over those edges with joins and aggregations, checkpointing to shared storage to truncate lineage.
"""
