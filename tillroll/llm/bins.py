"""A single island of an island-model grouping genetic algorithm for bin packing.

See Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing", 1996. Each gene is a whole bin. A *packing*
maps each item to its bin index. Bin indices are consecutive and start at 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

# Maximum number of bins injected by a crossover, and of least-filled bins emptied by a mutation.
_INJECTED_BINS = 24
_DISSOLVED_BINS = 48
# Items are placed in decreasing order of size, after sizes are randomly perturbed by up to this fraction.
_SIZE_NOISE = 0.2


@dataclass(frozen=True)
class Island:
    """A bin packing problem together with this island's own random number generator."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, so no result is worse than that, plus randomized variants."""
        unassigned = np.full(len(self.sizes), -1, np.int32)
        return [
            self.best_fit(unassigned, _SIZE_NOISE * self.random.random() if i else 0)
            for i in range(size)
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the ``size`` fittest packings, best first."""
        by_fitness = {self.fitness(packing): packing for packing in population}
        for _ in range(generations):
            parents = list(by_fitness.values())
            shuffled_indices = self.random.permutation(len(parents))
            child = self.child(
                parents[shuffled_indices[0]], parents[shuffled_indices[-1]]
            )
            by_fitness.setdefault(self.fitness(child), child)
            while len(by_fitness) > size:
                del by_fitness[min(by_fitness)]
        return [
            by_fitness[fitness] for fitness in sorted(by_fitness, reverse=True)[:size]
        ]

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load of each bin, ignoring unassigned items (bin -1)."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def fitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Score a packing by fewest bins, then by sum of squared loads, which favors having a nearly empty bin."""
        loads = self.fills(packing)
        return -len(loads), int(loads @ loads)

    def child(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Cross over two packings, empty a few of the least-filled bins, and reinsert unassigned items by best fit."""
        donor_loads = self.fills(donor)
        candidate_bins = np.flatnonzero(donor_loads >= np.median(donor_loads))
        injected_bins = self.random.choice(
            candidate_bins, self.random.integers(1, _INJECTED_BINS + 1)
        )
        offspring = inject_bins(receiver, donor, injected_bins)
        emptiest_bins = np.argsort(self.fills(receiver), kind="stable")[
            : self.random.integers(1, _DISSOLVED_BINS + 1)
        ]
        offspring[np.isin(offspring, emptiest_bins)] = -1
        return self.best_fit(offspring, _SIZE_NOISE * self.random.random())

    def best_fit(self, partial_packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unassigned item (bin -1) to the fullest bin it fits in, opening a new bin if there is none."""
        packing = partial_packing.copy()
        loads = self.fills(partial_packing)
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[open_bin_ids]).tolist(), open_bin_ids.tolist())
        )
        items = np.flatnonzero(partial_packing < 0)
        items = items[
            np.argsort(
                -self.sizes[items] * (1 + noise * self.random.random(len(items))),
                kind="stable",
            )
        ]
        assignments, bin_count = [], len(loads)
        for size in self.sizes[items].tolist():
            if (index := bisect_left(open_bins, (size,))) < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self.capacity
                bin_id = bin_count
                bin_count = bin_count + 1
            if free_space > size:
                insort(open_bins, (free_space - size, bin_id))
            assignments.append(bin_id)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]


def inject_bins(
    receiver: np.ndarray, donor: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Return the receiver packing with the donor's ``bins`` added.

    To avoid duplicating items, receiver bins that contain an injected item are removed. Their remaining items become
    unassigned (bin -1).
    """
    is_injected = np.isin(donor, bins)
    offspring = np.where(np.isin(receiver, receiver[is_injected]), -1, receiver)
    offspring[is_injected] = receiver.max() + 1 + donor[is_injected]
    return offspring
