"""Load and save model checkpoints, stored as Parquet rows of ``(tensor, shape, weights)``."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkmine.sources.filesystem import base_name, glob, write_bytes_atomic, read_bytes

Tensors = dict[str, np.ndarray]
Shapes = Mapping[str, tuple[int, ...]]


def _validate_tensors(table: pa.Table, shapes: Shapes) -> Tensors:
    index_by_name = {
        name: index for index, name in enumerate(table["tensor"].to_pylist())
    }
    tensors = {}
    for name, shape in shapes.items():
        if name not in index_by_name:
            raise LookupError(f"the checkpoint has no tensor {name!r}")
        stored_shape = tuple(table["shape"][index_by_name[name]].as_py())
        values = table["weights"][index_by_name[name]].values.to_numpy(
            zero_copy_only=False
        )
        if stored_shape != tuple(shape) or values.size != math.prod(shape):
            raise ValueError(
                f"tensor {name!r} has shape {stored_shape} and {values.size} values; expected {tuple(shape)}"
            )
        tensors[name] = values.astype(np.float64).reshape(shape)
    return tensors


def load_tensors(weights_df: DataFrame, shapes: Shapes) -> Tensors:
    """Load the named tensors from a weights table, raising on a missing tensor or shape mismatch."""
    return _validate_tensors(
        weights_df.filter(col("tensor").isin(*shapes)).toArrow(), shapes
    )


@dataclass(frozen=True)
class Checkpoint:
    """Model weights after ``epoch`` completed epochs, with the corresponding loss or accuracy."""

    tensors: Tensors
    epoch: int
    score: float


class CheckpointFolder:
    """A folder of sequentially numbered checkpoint files, where the latest one is current.

    Each file is renamed into place only after it is fully written, so an interrupted save
    leaves the previous checkpoint as the latest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _files(self) -> list[str]:
        return glob(self.spark, self.path, f"{'[0-9]' * 8}.parquet")

    def save(self, checkpoint: Checkpoint) -> None:
        """Save a checkpoint under the next sequence number."""
        tensors = checkpoint.tensors
        table = pa.table(
            {
                "tensor": list(tensors),
                "shape": pa.array(
                    [tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())
                ),
                "weights": [
                    tensor.astype(np.float64).ravel() for tensor in tensors.values()
                ],
                "epoch": [checkpoint.epoch] * len(tensors),
                "score": [float(checkpoint.score)] * len(tensors),
            }
        )
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer, use_dictionary=False)
        files = self._files()
        next_index = (
            int(base_name(files[-1]).removesuffix(".parquet")) + 1 if files else 0
        )
        write_bytes_atomic(
            self.spark,
            f"{self.path}/{next_index:08d}.parquet",
            buffer.getvalue().to_pybytes(),
        )

    def load(self, shapes: Shapes | None = None) -> Checkpoint:
        """Load the latest checkpoint, raising if none exists or it does not match the optional ``shapes``."""
        files = self._files()
        if not files:
            raise FileNotFoundError(f"no checkpoint in {self.path}")
        table = pq.ParquetFile(
            pa.BufferReader(read_bytes(self.spark, files[-1]))
        ).read()
        shapes = shapes or dict(
            zip(table["tensor"].to_pylist(), table["shape"].to_pylist())
        )
        return Checkpoint(
            _validate_tensors(table, shapes),
            table["epoch"][0].as_py(),
            table["score"][0].as_py(),
        )
