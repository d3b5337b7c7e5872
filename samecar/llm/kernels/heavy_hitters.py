"""Misra-Gries heavy-hitters summary of the digests in one partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa

SCHEMA = pa.schema({"digest": pa.binary(), "weight": pa.int64()})


def summarize(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most `counters` digests, each with a `weight` that undercounts it by at most rows / (counters + 1).

    Counters are decremented once per batch, as in a summary merge (Agarwal et al., "Mergeable summaries", 2012).
    """
    weights = Counter()
    for batch in batches:
        weights.update(batch["digest"].to_pylist())
        if len(weights) > counters:
            threshold = sorted(weights.values(), reverse=True)[counters]
            weights = Counter(
                {
                    digest: weight - threshold
                    for digest, weight in weights.items()
                    if weight > threshold
                }
            )
    yield pa.record_batch([list(weights), list(weights.values())], SCHEMA)
