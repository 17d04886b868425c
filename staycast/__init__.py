"""Audit subscriber data, train a churn model and score accounts on Apache Spark."""

from staycast.spec import Rule, TableSpec
from staycast.subscribers import SUBSCRIBERS

__all__ = ["SUBSCRIBERS", "Rule", "TableSpec"]
