"""Threat scoring of network flows on Spark, with explanations, human review and an audit trail."""

__version__ = "0.1.0"
