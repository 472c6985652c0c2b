"""Two-hop paths within bounded square tiles of the distance matrix. Missing distances are NaN."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_PAIRS_PER_CHUNK = 2048


def build_dense_tile(cells: pa.Table, tile_size: int) -> pa.Table:
    """Pack the stored distances between the airport blocks ``block`` and ``via`` into a single row."""
    distances = np.full((tile_size, tile_size), np.nan)
    distances[cells["row"].to_numpy(), cells["column"].to_numpy()] = cells[
        "distance"
    ].to_numpy()
    return (
        cells.select(["block", "via"])
        .slice(0, 1)
        .append_column("tile", [[distances.tobytes()]])
    )


def compute_two_hop_distances(
    batches: Iterable[pa.RecordBatch], tile_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield two-hop statistics for missing ``pairs`` of airport indices, per block of intermediate airports."""
    for batch in batches:
        for pairs, *tiles in zip(batch["pairs"], batch["tile_a"], batch["tile_b"]):
            tile_a, tile_b = (
                np.frombuffer(tile.as_buffer()).reshape(tile_size, tile_size)
                for tile in tiles
            )
            for start in range(0, len(pairs), _PAIRS_PER_CHUNK):
                a, b = (
                    field.to_numpy()
                    for field in pairs.values[
                        start : start + _PAIRS_PER_CHUNK
                    ].flatten()
                )
                distances_a = tile_a[a % tile_size]
                distances_b = tile_b[b % tile_size]
                path_lengths = distances_a + distances_b
                yield pa.record_batch(
                    {
                        "number_a": a,
                        "number_b": b,
                        "common": np.count_nonzero(~np.isnan(path_lengths), axis=1),
                        "equal": np.count_nonzero(distances_a == distances_b, axis=1),
                        "least": np.fmin.reduce(path_lengths, axis=1, initial=np.inf),
                    }
                )
