"""Metadata-driven lakehouse loads on stock Apache Spark: landing, bronze, silver and gold."""

from siltworks.model import Run, Source
from siltworks.session import build_session
from siltworks.sources.extracts import Extracts
from siltworks.sources.lake import Lake

__all__ = ["Extracts", "Lake", "Run", "Source", "build_session"]
