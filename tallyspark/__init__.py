"""Retail batch analytics on Spark.

Raw customer, product and sale feeds arrive as text. The library validates them
with two gates (a rules gate that quarantines and a typed contract gate that
rejects), loads a star schema with type-2 dimension history and an idempotent
fact, checks and audits each load, and answers revenue, margin, lifetime value,
cohort, inventory and forecast questions as DataFrame plans.
"""

from tallyspark.session import AS_OF, build_session, scratch_root

__all__ = ["AS_OF", "build_session", "scratch_root"]
