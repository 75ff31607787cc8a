"""A daily lakehouse for basketball exports: landed CSV to raw, staging and production."""

from hooplake.plans.pipeline import Pipeline
from hooplake.plans.templates import SqlEntity
from hooplake.sources.landing import Landing
from hooplake.sources.warehouse import Warehouse

__all__ = ["Landing", "Pipeline", "SqlEntity", "Warehouse"]
__version__ = "0.1.0"
