"""Subscription billing analytics on Spark: from landed CSV files to churn scores."""

from lapsewise.session import build_session
from lapsewise.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
