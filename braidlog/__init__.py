"""Sharded, ordered record logs on Spark: a streaming source, a sink, and related jobs."""

from braidlog.errors import DataLossError, ListingError, OptionError, RefusedRowsError
from braidlog.session import build_session
from braidlog.sources.log import Log
from braidlog.streaming.sink import Sink
from braidlog.streaming.source import Source

__all__ = [
    "DataLossError",
    "ListingError",
    "Log",
    "OptionError",
    "RefusedRowsError",
    "Sink",
    "Source",
    "build_session",
]
