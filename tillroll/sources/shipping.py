"""Distribute this package to the executors so that Python workers can import it without installing it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillroll.sources import files, scratch

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and send it to the executors, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch.create_scratch_folder(spark, 'code', scoped=False)}/{_PACKAGE_DIR.name}-source.zip"
    files.create_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)
