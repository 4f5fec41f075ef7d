"""Integer product quantisation, which compresses vectors to one byte per subvector.

Components are scaled and floored, and each vector is split into equal-length subvectors (``parts``). Each
subspace has its own codebook, trained with Lloyd's algorithm (k-means) over all rows. Tasks find the nearest
centroids with a ``Gnat`` index and emit only partial sums and counts, so no vectors are shuffled. Integer
sums are order-independent, so the codes are deterministic across partitionings and task retries.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.llm import saved
from seismark.llm.arrays import binary_array, flatten_strings
from seismark.llm.frames import unique_column_name
from seismark.llm.gnat import Gnat

_ENTRIES_PER_BYTE = 256


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks for vectors of dimension ``length``, scaled by ``scale``.

    ``entries`` holds the integer centroids, indexed by subspace, code and component. The codebooks are
    serialised with each task and are no larger than 256 vectors.
    """

    entries: np.ndarray
    length: int
    scale: int

    def digest(self) -> str:
        """Return a fingerprint of the codebooks: the SHA-256 of their comma-separated decimal components."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new directory. Stored codes cannot be decoded without them."""
        components = pa.table(
            {"place": np.arange(self.entries.size), "component": self.entries.ravel()}
        )
        metadata = {
            "shape": self.entries.shape,
            "length": self.length,
            "scale": self.scale,
        }
        saved.write(path, "codebooks", spark.createDataFrame(components), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load saved codebooks. The round trip preserves their ``digest``."""
        components_df, metadata = saved.read(spark, path, "codebooks")
        entries = components_df.toArrow().sort_by("place")["component"].to_numpy()
        return cls(
            entries.reshape(metadata["shape"]), metadata["length"], metadata["scale"]
        )

    def encode(self, vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
        """Add ``code``, the nearest centroid index per subvector as one byte, and ``error``, the total squared error.

        Ties resolve to the lower index. Rows whose vector is null, or contains a null or non-finite component,
        are dropped. Vectors with the wrong dimension, or large enough that the error could overflow 64 bits,
        are kept with a null code and error. Each row is encoded independently, regardless of its id.
        """

        def encode_batch(column: pa.Array) -> pa.Array:
            is_valid = pc.is_valid(column).to_numpy(False)
            codes, errors = self._assign(self._parts(column.drop_null()))
            packed = binary_array(
                codes.ravel(), len(self.entries) * np.arange(len(codes) + 1)
            ).cast(pa.binary())
            indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            return pa.StructArray.from_arrays(
                [packed.take(indices), pa.array(errors).take(indices)],
                ["code", "error"],
            )

        vector = F.col(vector_column)
        temp_col = unique_column_name(vectors, "_coded")
        is_encodable = self._fits(vector) & F.lit(self.entries.size > 0)
        encoded = F.arrow_udf(encode_batch, "code binary, error long")(
            F.when(is_encodable, vector)
        )
        encoded_df = vectors.filter(_is_finite(vector)).withColumn(temp_col, encoded)
        return encoded_df.withColumns(
            {field: F.col(temp_col)[field] for field in ("code", "error")}
        ).drop(temp_col)

    def decode(self, encoded_df: DataFrame, code_column: str = "code") -> DataFrame:
        """Add ``decoded``, the vector reconstructed at the quantisation bin midpoints, or null if the code is null."""
        parts = len(self.entries)

        def decode_batch(column: pa.Array) -> pa.Array:
            is_valid = pc.is_valid(column).to_numpy(False)
            codes = flatten_strings(column.drop_null())[0].reshape(-1, parts)
            quantised = self.entries[np.arange(parts), codes].reshape(
                len(codes), parts * self._width
            )[:, : self.length]
            offsets = pa.array(
                self.length * np.append(0, np.cumsum(is_valid)), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets,
                (quantised.ravel() + 0.5) / self.scale,
                mask=pa.array(~is_valid),
            )

        return encoded_df.withColumn(
            "decoded", F.arrow_udf(decode_batch, "array<double>")(code_column)
        )

    def refined(self, vectors: DataFrame) -> Codebooks:
        """Return the codebooks after one Lloyd iteration over the ``vector`` column.

        Each centroid becomes the floored mean of its assigned subvectors. Unused centroids are unchanged.
        """
        parts, size, width = self.entries.shape

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((parts * size, width), np.int64)
            counts = np.zeros(parts * size, np.int64)
            for batch in batches:
                subvectors = self._parts(batch["vector"])
                assignments = (
                    self._assign(subvectors)[0] + size * np.arange(parts)
                ).ravel()
                np.add.at(totals, assignments, subvectors.reshape(-1, width))
                counts += np.bincount(assignments, minlength=parts * size)
            counts = np.repeat(counts, width)
            used = np.flatnonzero(counts)
            yield pa.record_batch(
                {"place": used, "total": totals.ravel()[used], "count": counts[used]}
            )

        partial_sums = vectors.select("vector").mapInArrow(
            aggregate_partition, "place long, total long, count long"
        )
        totals_df = partial_sums.groupBy("place").agg(
            F.sum(F.col("total").cast("decimal(28)")), F.sum("count")
        )
        entries = self.entries.copy()
        # Safe to collect: at most one row per codebook component.
        for flat_index, total, count in totals_df.collect():
            entries.flat[flat_index] = int(total) // count
        return replace(self, entries=entries)

    @property
    def _width(self) -> int:
        return self.entries.shape[2]

    @cached_property
    def _trees(self) -> list[Gnat]:
        return [Gnat(codebook) for codebook in self.entries if len(codebook)]

    def _fits(self, vector: Column) -> Column:
        limit = math.isqrt(2**61 // (len(self.entries) * self._width)) - 2
        max_abs = F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")
        return (F.size(vector) == self.length) & (max_abs <= limit / self.scale)

    def _parts(self, vectors: pa.Array) -> np.ndarray:
        """Quantise vectors to integers of shape (rows, parts, width), zero-padding if they do not split evenly."""
        values = (
            vectors.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(vectors), self.length)
        )
        quantised = np.zeros((len(vectors), len(self.entries) * self._width), np.int64)
        quantised[:, : self.length] = np.floor(values * self.scale)
        return quantised.reshape(len(vectors), len(self.entries), self._width)

    def _assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = np.zeros(subvectors.shape[:2], np.uint8)
        errors = np.zeros(len(subvectors), np.int64)
        for part, tree in enumerate(self._trees):
            codes[:, part], squared_distances = tree.nearest(subvectors[:, part])
            errors += squared_distances
        return codes, errors


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    size: int = 64,
    *,
    rounds: int = 2,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Codebooks:
    """Train codebooks for ``rounds`` Lloyd iterations, seeded from the ``size`` vectors with the smallest ids.

    The dimension is the most common non-zero vector length, or the shortest on ties. Training uses all rows
    that ``Codebooks.encode`` can encode. With fewer than ``size`` such rows the codebooks have fewer centroids,
    and with none they are empty. Rows are not deduplicated. When seeding, rows with the same id are ordered
    by vector, and null ids sort last.
    """
    if parts < 1 or scale < 1 or rounds < 0 or not 1 <= size <= _ENTRIES_PER_BYTE:
        raise ValueError(
            f"Parts and scale must be positive, and a codebook has 1 to {_ENTRIES_PER_BYTE} entries"
        )
    vector = F.col("vector")
    input_df = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    finite_df = input_df.filter(_is_finite(vector))
    length_counts = (
        finite_df.groupBy(F.size(vector).alias("length")).count().filter("length > 0")
    )
    length, _ = length_counts.orderBy(F.desc("count"), "length").first() or (1, 0)

    codebooks = Codebooks(
        np.zeros((parts, 0, math.ceil(length / parts)), np.int64), length, scale
    )
    training_df = finite_df.filter(codebooks._fits(vector))
    seeds = (
        training_df.orderBy(F.asc_nulls_last("id"), vector)
        .limit(size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    codebooks = replace(
        codebooks, entries=codebooks._parts(seeds).transpose(1, 0, 2).copy()
    )
    for _ in range(rounds):
        codebooks = codebooks.refined(training_df)
    return codebooks


def _is_finite(vector: Column) -> Column:
    # Spark sorts NaN above infinity, and the min and max of an empty array are null.
    extremes = (
        F.zeroifnull(F.abs(extreme(vector).cast("double")))
        for extreme in (F.array_min, F.array_max)
    )
    return (
        (F.greatest(*extremes) < math.inf)
        & (F.size(F.array_compact(vector)) == F.size(vector))
        & vector.isNotNull()
    )
