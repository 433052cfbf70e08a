"""Storage for the model's four tables, which are published atomically."""

from pyspark.sql import SparkSession

from tillroll.model import Model
from tillroll.schema import MODEL_SCHEMAS
from tillroll.sources import files
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.tables import table_path


def read_snapshot_model(snapshot: Snapshot) -> Model:
    """Read the model tables from a snapshot."""
    return Model(**{name: snapshot.read(name) for name in MODEL_SCHEMAS})


def open_model(spark: SparkSession, location: str) -> Model:
    """Read the latest published model. Raises ``FileNotFoundError`` if no load has completed in ``location``."""
    return read_snapshot_model(Snapshot.latest(spark, location))


def write_model(model: Model, location: str) -> Model:
    """Overwrite and publish the four model tables, and return the written model."""
    snapshot = Snapshot.latest(model.spark, location).emptied()
    snapshot.replace_all(
        {name: table.to(MODEL_SCHEMAS[name]) for name, table in model.tables().items()}
    )
    snapshot.publish()
    return read_snapshot_model(snapshot)


def clone_model(spark: SparkSession, data_dir: str, location: str) -> None:
    """Create a writable shallow clone of the model tables in ``data_dir`` without copying any data.

    The clone references the original files. Data merged into it later is stored in ``location``.
    """
    snapshot = Snapshot.latest(spark, location).emptied()
    for name, schema in MODEL_SCHEMAS.items():
        snapshot.define(
            name, [files.qualify_path(spark, table_path(data_dir, name))], schema
        )
    snapshot.publish()
