"""Bootstrap resampling of a driver pair's races, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def resample_chunks(
    batches: Iterator[pa.RecordBatch], resamples: int, ranks: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Bootstrap each chunk (`delta_ms`, `laps`) of a driver pair. `chunk_sizes` lists all the pair's chunk sizes.

    All chunks of a pair use its `stream` as the seed for allocating draws across chunks, so together they form
    exact resamples of the pair's data. For a single-chunk pair, `bounds` holds the final result: the resampled
    gaps at the zero-based `ranks`. Otherwise `delta_sums` and `lap_sums` hold partial sums for each resample.
    """
    for batch in batches:
        bounds, delta_sums, lap_sums = [], [], []
        for row in batch.to_pylist():
            sizes = np.array(row["chunk_sizes"])
            seed = row["stream"] % 2**64
            draw_counts = np.random.default_rng(seed).multinomial(
                sizes.sum(), sizes / sizes.sum(), resamples
            )
            ends = np.cumsum(draw_counts[:, row["chunk_no"]])
            indices = np.random.default_rng([seed, row["chunk_no"] + 1]).integers(
                len(row["laps"]), size=ends[-1]
            )
            deltas, laps = (
                _segment_sums(np.take(row[name], indices), ends)
                for name in ("delta_ms", "laps")
            )
            is_single_chunk = len(sizes) == 1
            bounds.append(
                np.partition(deltas / laps, ranks)[list(ranks)]
                if is_single_chunk
                else None
            )
            delta_sums.append(None if is_single_chunk else deltas)
            lap_sums.append(None if is_single_chunk else laps)
        yield pa.record_batch(
            {
                "driver_id": batch["driver_id"],
                "rival_id": batch["rival_id"],
                "bounds": pa.array(bounds, pa.list_(pa.float64())),
                "delta_sums": pa.array(delta_sums, pa.list_(pa.int64())),
                "lap_sums": pa.array(lap_sums, pa.list_(pa.int64())),
            }
        )


def _segment_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)
