"""Churn, funnel, voting, catalog and savings analytics as PySpark jobs."""

from tallyloom.session import build_session

__all__ = ["build_session"]
