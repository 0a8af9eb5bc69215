"""NumPy kernels that run inside Spark tasks, each on a bounded chunk of the data."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.compute import field
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPECTATIONS_SCHEMA = "feature long, coefficient double, rows double, positives double, expected double, expected_without double"
TILE_SCHEMA = "tile_row int, tile_column int, places array<int>, visits array<double>"
TILE_ROLES = ("own", "in", "out")

_CHUNK_BYTES = 32 << 20
# Convergence tolerance for the remaining transition probabilities, and the iteration limit (paths of 2 ** 64 steps).
_NEGLIGIBLE_CHANCE, _MAX_SQUARINGS = 1e-26, 64


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine batches into chunks large enough to amortize NumPy overhead and small enough to fit in memory."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def collapse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each chunk's (node, parent) edges so nodes point to the minimum node in their connected component."""
    for chunk in _rebatch(batches):
        endpoints = np.stack([chunk["node"].to_numpy(), chunk["parent"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = node_indices.reshape(endpoints.shape)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        has_parent = nodes[root] != nodes
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
        )


def _upper_triangle_rows(
    lengths: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Iterate over X'X row by row (Gustavson, 1978), which keeps memory linear in the non-zero entries of X.

    X is sparse: ``lengths`` holds each row's entry count, and ``columns`` its column indices in ascending order.
    For each row of X'X, yield its index and the positions of the two entries in every upper-triangle term.
    """
    row_end = np.repeat(np.cumsum(lengths), lengths)
    labels, counts = np.unique(columns, return_counts=True)
    for label, entries in zip(
        labels, np.split(np.argsort(columns, kind="stable"), np.cumsum(counts)[:-1])
    ):
        spans = row_end[entries] - entries
        right_indices = np.arange(spans.sum()) + np.repeat(
            row_end[entries] - np.cumsum(spans), spans
        )
        yield label, np.repeat(entries, spans), right_indices


def gram_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the sparse upper triangle of X'X for a binary matrix X, and separately for its flagged entries.

    Each input row holds one row of X as ``cells``: (column, flagged) pairs sorted by column.
    """
    for chunk in _rebatch(batches):
        columns, flagged = (
            part.to_numpy(zero_copy_only=False)
            for part in chunk["cells"].flatten().flatten()
        )
        labels, columns = np.unique(columns, return_inverse=True)
        for row, left, right in _upper_triangle_rows(
            chunk["cells"].value_lengths().to_numpy(), columns
        ):
            total = np.bincount(columns[right])
            total_flagged = np.bincount(
                columns[right[flagged[left] & flagged[right]]], minlength=len(total)
            )
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                [
                    np.full(len(nonzero), labels[row]),
                    labels[nonzero],
                    total[nonzero],
                    total_flagged[nonzero],
                ],
                names=["row", "column", "total", "total_flagged"],
            )


def _to_dense_matrix(tile: pa.Table, side: int) -> np.ndarray:
    """Convert a table holding one sparse tile to a dense square matrix; an empty table gives all zeros."""
    indices, visits = (
        tile[name].combine_chunks().flatten().to_numpy()
        for name in ("places", "visits")
    )
    return np.bincount(indices, visits, side * side).reshape(side, side).astype(float)


def expected_visits(tile: pa.Table, side: int) -> np.ndarray:
    """Compute the fundamental matrix I + Q + Q^2 + ... of a tile Q by repeated squaring.

    Avoiding subtraction preserves precision for rare states and keeps unreachable states at exactly zero.
    """
    visits = np.eye(side)
    transition_probs = _to_dense_matrix(tile, side)
    for _ in range(_MAX_SQUARINGS):
        if transition_probs.max() <= _NEGLIGIBLE_CHANCE:
            return visits
        visits = visits + visits @ transition_probs
        transition_probs = transition_probs @ transition_probs
    raise RuntimeError("the chain did not converge: some of its paths never end")


def make_tile_updater(block_visits: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Return a function that updates a tile with the paths through a block, given the block's expected visits."""

    def update_tile(tiles: pa.Table) -> pa.Table:
        direct, inbound, outbound = (
            _to_dense_matrix(tiles.filter(field("role") == role), len(block_visits))
            for role in TILE_ROLES
        )
        visits = (direct + inbound @ block_visits @ outbound).ravel()
        indices = np.flatnonzero(visits).astype(np.int32)
        key = {name: tiles[name][:1] for name in ("tile_row", "tile_column")}
        return pa.table({**key, "places": [indices], "visits": [visits[indices]]})

    return update_tile


class _LogisticChunk:
    """Examples scored by a logistic model, each with sorted binary features and ``rows`` and ``positives`` counts."""

    def __init__(
        self, chunk: pa.RecordBatch, features: np.ndarray, model: np.ndarray
    ) -> None:
        self.rows = chunk["rows"].to_numpy()
        self.positives = chunk["positives"].to_numpy()
        lengths = chunk["features"].value_lengths().to_numpy()
        feature_indices = np.searchsorted(
            features, chunk["features"].flatten().to_numpy()
        )
        # The intercept is the model's last coefficient, so append a constant feature to every example.
        self.column = np.insert(feature_indices, np.cumsum(lengths), len(features))
        self.lengths = lengths + 1
        self.example = np.repeat(np.arange(len(lengths)), self.lengths)
        self.log_odds = np.bincount(self.example, model[self.column], len(lengths))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _non_zero_cells(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"cell": np.flatnonzero(vector), "value": vector[vector != 0]}
    )


def logistic_derivatives(
    batches: Iterator[pa.RecordBatch],
    features: np.ndarray,
    model: np.ndarray,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's log loss, gradient and Hessian, flattened into one sparse vector.

    The Hessian is limited to the upper triangles of its diagonal blocks of ``width`` features, in block order.
    """
    size = len(model)
    loss = 0.0
    gradient = np.zeros(size)
    hessian = np.zeros((size, width))
    for chunk in _rebatch(batches):
        data = _LogisticChunk(chunk, features, model)
        expected = data.rows * _sigmoid(data.log_odds)
        curvature = (expected * _sigmoid(-data.log_odds))[data.example]
        loss += np.sum(
            data.rows * np.logaddexp(0, data.log_odds) - data.positives * data.log_odds
        )
        gradient += np.bincount(
            data.column, (expected - data.positives)[data.example], size
        )
        for row, left, right in _upper_triangle_rows(data.lengths, data.column):
            block_column = np.minimum(data.column[right] - row // width * width, width)
            hessian[row] += np.bincount(block_column, curvature[left], width + 1)[
                :width
            ]
    yield _non_zero_cells(np.concatenate([[loss], gradient, hessian.ravel()]))


def logistic_curvature(
    batches: Iterator[pa.RecordBatch],
    features: np.ndarray,
    model: np.ndarray,
    direction: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's full Hessian-vector product with ``direction``, without materializing the Hessian."""
    product = np.zeros(len(model))
    for chunk in _rebatch(batches):
        data = _LogisticChunk(chunk, features, model)
        projection = np.bincount(data.example, direction[data.column], len(data.rows))
        weighted = (
            data.rows * _sigmoid(data.log_odds) * _sigmoid(-data.log_odds) * projection
        )
        product += np.bincount(data.column, weighted[data.example], len(model))
    yield _non_zero_cells(product)


def logistic_expectations(
    batches: Iterator[pa.RecordBatch], features: np.ndarray, model: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute each feature's row count, observed positives, and expected positives with and without the feature."""
    for chunk in _rebatch(batches):
        data = _LogisticChunk(chunk, features, model)
        rows = data.rows[data.example]
        log_odds = data.log_odds[data.example]
        entry_metrics = {
            "rows": rows,
            "positives": data.positives[data.example],
            "expected": rows * _sigmoid(log_odds),
            "expected_without": rows * _sigmoid(log_odds - model[data.column]),
        }
        totals = {
            name: np.bincount(data.column, values, len(model))[:-1]
            for name, values in entry_metrics.items()
        }
        yield pa.record_batch(
            {"feature": features, "coefficient": model[:-1], **totals}
        )


def likeliest_half_life(delays: pd.DataFrame) -> pd.DataFrame:
    """Fit P(claimed) = 0.5 ** (delay / h) to one campaign's delay histogram by maximum likelihood.

    With r = ln 2 / h, the likelihood is maximized where the sum of the claimed delays equals the sum of
    d / (exp(r d) - 1) over the unclaimed ones. The latter decreases in r, so bisection finds r. Each
    bin is approximated by two points that match its mean and variance.
    """
    claimed = delays["claimed"].sum()
    claimed_hours = delays["claimed_hours"].sum()
    bins = delays[delays["unclaimed"] > 0]
    half_life = None
    if claimed and len(bins):
        hours = np.concatenate(
            [
                bins["mean_hours"] - bins["std_hours"],
                bins["mean_hours"] + bins["std_hours"],
            ]
        )
        weights = np.tile(bins["unclaimed"] / 2, 2)
        low = weights.sum() / (claimed_hours + weights @ hours / 2)
        high = weights.sum() / claimed_hours
        with np.errstate(over="ignore"):
            for _ in range(64):
                rate = np.sqrt(low * high)
                if np.sum(weights * hours / np.expm1(rate * hours)) > claimed_hours:
                    low = rate
                else:
                    high = rate
        half_life = np.log(2) / rate
    return (
        delays[["campaign_id"]]
        .drop_duplicates()
        .assign(
            journeys=claimed + bins["unclaimed"].sum(),
            claimed_journeys=claimed,
            half_life_hours=half_life,
        )
    )
