"""Downsample the model for development while preserving referential integrity."""

from pyspark.sql import functions as F

from tillroll.functions.hashing import hash_uniform
from tillroll.model import Model, exclude_guests


def sample_by_customer(model: Model, fraction: float = 0.1, seed: int = 42) -> Model:
    """Randomly sample non-guest customers, keeping all their invoices, invoice lines and referenced products."""
    customers = exclude_guests(model.customers).filter(
        hash_uniform(seed, "sample", F.col("customer_id")) < fraction
    )
    invoices = model.invoices.join(customers, "customer_id", "left_semi")
    lines = model.invoice_lines.join(invoices, "invoice_no", "left_semi")
    products = model.products.join(
        lines.select("stock_code").distinct(), "stock_code", "left_semi"
    )
    return Model(customers, products, invoices, lines)
