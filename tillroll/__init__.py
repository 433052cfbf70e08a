"""Retail invoice loading, quality control and analytics on PySpark."""

from tillroll.model import Model
from tillroll.session import get_spark

__all__ = ["Model", "get_spark"]
