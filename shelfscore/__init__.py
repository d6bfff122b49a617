"""A supplier scorecard for retailers, built on Apache Spark."""

from shelfscore.plans.scorecard import Scorecard
from shelfscore.session import build_session
from shelfscore.settings import Settings
from shelfscore.sources.tables import StoredTable

__all__ = ["Scorecard", "Settings", "StoredTable", "build_session"]
