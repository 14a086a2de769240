"""Save and load fitted models, so that every batch of a crawl is scored by the same model.

Each file is a compressed archive of named numpy arrays. It uses no pickles, so it is independent of the library's classes.
"""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from tagtide.sources import files


def save_arrays(spark: SparkSession, path: str, kind: str, **arrays: ArrayLike) -> None:
    """Atomically write a model's arrays, tagged with `kind`. Raises FileExistsError if the path already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=kind, **arrays)
    files.create_file(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load a saved model's arrays. Raises ValueError if the model type does not match `kind`."""
    with np.load(
        io.BytesIO(files.read_bytes(spark, path)), allow_pickle=False
    ) as archive:
        arrays = dict(archive)
    if str(arrays.pop("kind", None)) != kind:
        raise ValueError(f"{path} holds no {kind} model")
    return arrays
