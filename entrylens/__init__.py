"""Entry-page conversion funnels and clickstream analysis on Apache Spark."""

from entrylens.dataset import Inputs
from entrylens.operators.funnels import start_funnel, tracked_funnel
from entrylens.operators.heavy_visitors import heavy_visitors
from entrylens.operators.hits import dated_hits, flatten
from entrylens.operators.sessions import all_sessions
from entrylens.operators.start_sessions import start_sessions
from entrylens.operators.tracked_sessions import tracked_sessions
from entrylens.runtime import build_session
from entrylens.settings import ParameterKeys, QueryDates, Settings
from entrylens.sources.export import Export

__all__ = [
    "Export",
    "Inputs",
    "ParameterKeys",
    "QueryDates",
    "Settings",
    "all_sessions",
    "build_session",
    "dated_hits",
    "flatten",
    "heavy_visitors",
    "start_funnel",
    "start_sessions",
    "tracked_funnel",
    "tracked_sessions",
]
