"""flowlens: network-traffic threat analytics as Spark DataFrame jobs.

Packet exports become 5-tuple flows, labelled flow exports become one unified
table, detectors (isolation forest, boosted reranker) score it, and
evaluation, explanation and triage jobs turn the scores into analyst tables.
Every job is a function of DataFrames (or of a table folder) that returns a
DataFrame, so Catalyst plans each one end to end.
"""

from flowlens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
