"""P-stable LSH for Euclidean distance (Datar et al. 2004) with multi-probe querying (Lv et al. 2007).

Each hash projects a vector onto a Gaussian direction and quantizes the result into slots. A neighbour outside the
query's slot is most likely just past the nearer boundary, so nearby buckets can be ranked by their probability of
containing one. Probing them reduces the number of tables needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

MAX_HASHES = 48
# Beyond this many probes per table, adding a table gives better recall for the same cost.
MAX_PROBES = 64
# Slot width as a multiple of the neighbour distance at ``_FAR_QUANTILE``.
SLOT_WIDTH = 3.0
_FAR_QUANTILE = 0.9


@dataclass(frozen=True)
class HashTables:
    """LSH parameters per hash and table: a direction in slot units, a shift, and a multiplier for the bucket key."""

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    n_probes: int = MAX_PROBES

    @classmethod
    def draw(
        cls, n_tables: int, dimensions: int, width: float, seed: int
    ) -> HashTables:
        """Generate random tables with ``MAX_HASHES`` hashes each."""
        rng = np.random.default_rng(seed)
        shape = (MAX_HASHES, n_tables)
        directions = rng.normal(size=(*shape, dimensions)) / width
        return cls(directions, rng.random(shape), rng.integers(2**63, size=shape) | 1)

    @property
    def n_tables(self) -> int:
        """The number of tables."""
        return self.shifts.shape[1]

    def first(self, n_hashes: int, n_tables: int | None = None) -> HashTables:
        """Keep the first ``n_hashes`` hashes and, optionally, ``n_tables`` tables. Fewer hashes give larger buckets."""
        subset = (slice(n_hashes), slice(n_tables))
        return HashTables(
            self.directions[subset],
            self.shifts[subset],
            self.factors[subset],
            self.n_probes,
        )

    def positions(
        self, vectors: np.ndarray, hashes: slice | list[int] = slice(None)
    ) -> np.ndarray:
        """Return the projection per vector, hash and table, as a slot index plus a fractional offset."""
        projected = (
            np.tensordot(vectors, self.directions[hashes], (1, 2)) + self.shifts[hashes]
        )
        return np.clip(np.nan_to_num(projected), -(2.0**62), 2.0**62)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key per vector and table. Keys are distinct across tables."""
        return deque(self.buckets_by_hashes(vectors), maxlen=1)[0]

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per vector and table, most likely first, starting with the vector's own."""
        return deque(self.probes_by_hashes(vectors), maxlen=1)[0]

    def buckets_by_hashes(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the result of ``buckets`` using the first 0, 1, 2, ... hashes."""
        keys = np.tile(np.arange(self.n_tables), (len(vectors), 1))
        yield keys
        for hash_index, factor in enumerate(self.factors):
            keys = (
                keys
                + np.floor(self.positions(vectors, [hash_index])[:, 0]).astype(np.int64)
                * factor
            )
            yield keys

    def probes_by_hashes(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the result of ``probes`` using the first 0, 1, 2, ... hashes.

        Moving to an adjacent slot costs the squared distance to that boundary. Costs are additive across hashes, so
        pruning to the cheapest combinations after each hash still finds the cheapest overall.
        """
        keys = next(self.buckets_by_hashes(vectors))[..., None]
        costs = np.zeros(keys.shape)
        yield keys
        for position, factor in zip(
            np.moveaxis(self.positions(vectors), 1, 0)[..., None],
            self.factors[..., None],
        ):
            keys = keys + np.floor(position).astype(np.int64) * factor
            fraction = position % 1
            costs = np.concatenate(
                [costs, costs + fraction**2, costs + (1 - fraction) ** 2], axis=2
            )
            keys = np.concatenate([keys, keys - factor, keys + factor], axis=2)
            cheapest = np.argsort(costs, axis=2, kind="stable")[..., : self.n_probes]
            costs = np.take_along_axis(costs, cheapest, 2)
            keys = np.take_along_axis(keys, cheapest, 2)
            yield keys


def tune_tables(
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    background: np.ndarray,
    n_rows: int,
    n_tables: int,
    recall: float,
    seed: int,
) -> HashTables:
    """Choose the hash and probe counts that reach the target ``recall`` on sample queries at the lowest cost.

    A query's cost is its probe count plus its candidate count among ``n_rows``, estimated from a ``background`` sample,
    so larger datasets get finer buckets. The table count is fixed to keep the index size linear in the row count.
    Falls back to one table with no hashes (a single bucket), so the target recall is always reached.
    """
    query_indices = np.repeat(
        np.arange(len(queries)), [len(vectors) for vectors in neighbours]
    )
    near = np.concatenate(neighbours)
    far = background[
        np.random.default_rng(seed).integers(len(background), size=len(query_indices))
    ]
    radius = np.quantile(
        np.linalg.norm(near - queries[query_indices], axis=1), _FAR_QUANTILE
    )
    tables = HashTables.draw(
        n_tables, queries.shape[1], SLOT_WIDTH * radius or 1.0, seed
    )
    slots = np.floor(tables.positions(background))
    collision_rate = (slots == np.roll(slots, 1, axis=0)).mean()

    best = tables.first(0, n_tables=1)
    min_cost = np.inf
    stages = zip(
        tables.probes_by_hashes(queries),
        tables.buckets_by_hashes(near),
        tables.buckets_by_hashes(far),
    )
    for n_hashes, (probes, *buckets) in islice(enumerate(stages), 1, None):
        pair_probes = probes[query_indices]
        near_ranks, far_ranks = (
            _count_required_probes(keys, pair_probes) for keys in buckets
        )
        n_probes = int(np.quantile(near_ranks, recall, method="inverted_cdf"))
        if n_probes > MAX_PROBES:
            break
        # The sample can miss a very low selectivity, so use that of the query's own buckets as a lower bound.
        selectivity = max(
            (far_ranks <= n_probes).mean(),
            1 - (1 - collision_rate**n_hashes) ** n_tables,
        )
        if (cost := selectivity * n_rows + n_tables * n_probes) < min_cost:
            best = replace(tables.first(n_hashes), n_probes=n_probes)
            min_cost = cost
    return best


def _count_required_probes(buckets: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Return the probes per table needed to find each pair in any table, or ``MAX_PROBES + 1`` if never found."""
    hits = (probes == buckets[..., None]).any(axis=1)
    return np.where(hits.any(axis=1), hits.argmax(axis=1), MAX_PROBES) + 1
