"""A persistent index of binary-quantized vectors that supports incremental appends.

Codes are only valid with the centres and rotation that produced them, so every commit stores the
codebook in its metadata. Readers load rows and codebook from the same commit, even during a rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.llm.bit_codes import Quantizer
from tillhouse.llm.corpus import ship_package
from tillhouse.llm.neighbours import Codebook, VectorIndex, code_vectors
from tillhouse.sources.committed_table import CommittedTable


@dataclass(frozen=True)
class StoredIndex:
    """A vector index persisted at ``path``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def write(self, index: VectorIndex) -> None:
        """Overwrite the stored index and reset the last committed batch id."""
        codebook = index.codebook
        metadata = {
            "centres": [centre.tolist() for centre in codebook.centres.values()],
            "min_bits": codebook.min_bits,
            "seed": codebook.seed,
            "rotated": _rotated_probe(codebook),
            "batch": None,
        }
        self._table.replace(index.rows, metadata)

    def read(self) -> VectorIndex:
        """Load the index, including all committed batches, for use with ``find_neighbours``."""
        commit = self._table.require_commit()
        ship_package(self.spark)
        return VectorIndex(self._table.read(commit), self._codebook(commit.note))

    def add(
        self,
        vectors: DataFrame,
        batch_id: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> bool:
        """Encode and append vectors without scanning existing rows; return False if skipped.

        Batch ids must increase. An id at or below the last committed one is skipped as a replay,
        which makes this idempotent for streaming ``foreachBatch``. Vectors are filtered as in
        ``build_index``, and vector ids are not deduplicated against existing rows. Double vectors
        cannot be appended to a float index.
        """
        commit = self._table.require_commit()
        if commit.note["batch"] is not None and batch_id <= commit.note["batch"]:
            return False
        rows = code_vectors(
            vectors, self._codebook(commit.note), id_col, vector_col
        ).rows
        if dict(self._table.read(commit).dtypes)["vector"] == "array<double>":
            rows = rows.withColumn("vector", col("vector").cast("array<double>"))
        self._table.append(rows, {**commit.note, "batch": batch_id})
        return True

    @property
    def _table(self) -> CommittedTable:
        return CommittedTable(self.spark, self.path)

    def _codebook(self, metadata: dict) -> Codebook:
        centres = {len(centre): np.array(centre) for centre in metadata["centres"]}
        codebook = Codebook(centres, metadata["min_bits"], metadata["seed"])
        if not np.allclose(_rotated_probe(codebook), metadata["rotated"], atol=1e-5):
            raise RuntimeError(
                f"{self.path} was coded with another rotation; build it again"
            )
        return codebook


def _rotated_probe(codebook: Codebook) -> list[float]:
    """Fingerprint the rotation with a fixed vector, since NumPy's seeded output may change."""
    directions, _ = Quantizer(np.zeros(4), codebook.min_bits, codebook.seed).rotate(
        np.ones((1, 4))
    )
    return directions[0, :8].tolist()
