"""Per-task size limits, and size checks for collects and broadcasts."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class SizeLimit:
    """A threshold for splitting work further, configurable per session. Exceeding it never drops rows."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum rows of a single group sorted in one task.
SORTED_ROWS = SizeLimit("spark.locusmill.sortedRows", 500_000)
# Samples per tile and markers per slab of the array genotype matrix.
TILE_SAMPLES = SizeLimit("spark.locusmill.tileSamples", 2560)
SLAB_MARKERS = SizeLimit("spark.locusmill.slabMarkers", 2048)
# Bytes of covariates, traits and offsets per null model tile, and sparse calls joined to a tile per task.
TILE_BYTES = SizeLimit("spark.locusmill.tileBytes", 16 << 20)
CELL_CALLS = SizeLimit("spark.locusmill.cellCalls", 500_000)
# Number of tiles whose sums a task pre-aggregates before the shuffle.
BAND_TILES = SizeLimit("spark.locusmill.bandTiles", 16)
# Bytes per panel: the rows of a large matrix that are transferred and solved together.
PANEL_BYTES = SizeLimit("spark.locusmill.panelBytes", 64 << 20)
# Maximum bytes of temporary block predictions on disk at once. A single trait may exceed this limit.
PREDICTION_BYTES = SizeLimit("spark.locusmill.predictionBytes", 512 << 20)
# Initial slot count for a kernel test. Sets with more columns share slots, and get more until p-values converge.
KERNEL_SLOTS = SizeLimit("spark.locusmill.kernelSlots", 512)
# Maximum bytes of model parameters broadcast or collected in one pass over the data.
MODEL_BYTES = SizeLimit("spark.locusmill.modelBytes", 256 << 20)
# Broadcast threshold in bytes for variant or sample lists of known size. Broadcasting avoids shuffling the calls.
BROADCAST_BYTES = SizeLimit("spark.locusmill.broadcastBytes", 256 << 20)
# Call count above which a gene study runs its steps sequentially, to limit the disk usage of shuffle files.
STEP_CALLS = SizeLimit("spark.locusmill.stepCalls", 10_000_000)
# Number of calls that a study tests between commits.
COMMIT_CALLS = SizeLimit("spark.locusmill.commitCalls", 200_000_000_000)


def collect_with_limit(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table, such as settings or model dimensions. Raise ValueError if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with exact size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], struct_type).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def num_chunks(total: float, chunk_size: float) -> int:
    """Return the number of chunks of at most ``chunk_size`` needed for ``total``, with a minimum of one."""
    return max(1, math.ceil(total / chunk_size))


def get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def split_into_batches[T](
    items: Sequence[T], bytes_per_item: int, df: DataFrame
) -> list[Sequence[T]]:
    """Split models into batches whose combined parameters fit within ``MODEL_BYTES``."""
    batch_size = max(1, MODEL_BYTES.of(df) // max(1, bytes_per_item))
    return [
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    ]


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if the in-memory size ``n_bytes`` is within ``BROADCAST_BYTES``."""
    return df.hint("broadcast") if n_bytes <= BROADCAST_BYTES.of(df) else df
