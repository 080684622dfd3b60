"""A layered Spark warehouse for plug-in car registrations and sales."""

from plugmart.operators.quality import QualityError
from plugmart.plans.layers.loads import LoadOptions, load_warehouse
from plugmart.storage.warehouse import Warehouse

__all__ = ["LoadOptions", "QualityError", "Warehouse", "load_warehouse"]
