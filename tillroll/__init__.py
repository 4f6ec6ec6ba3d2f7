"""Spark jobs for retail analytics, data quality and data loading for a web shop."""

from tillroll.session import build_session
from tillroll.sources.shop import Shop, open_shop, open_snapshot

__all__ = ["Shop", "build_session", "open_shop", "open_snapshot"]
