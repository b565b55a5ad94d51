"""Star-schema warehouse loading and time-tracking reports on PySpark."""

from tallystar.operators.dimension import Dimension, load_dimension
from tallystar.operators.sql_steps import sql_transform
from tallystar.plans.upgrades import Upgrade
from tallystar.session import build_session
from tallystar.sources.export import TrackerExport
from tallystar.sources.store import TableStore

__all__ = [
    "Dimension",
    "TableStore",
    "TrackerExport",
    "Upgrade",
    "build_session",
    "load_dimension",
    "sql_transform",
]
