"""Bin packing of a length histogram by linear grouping (Fernandez de la Vega and Lueker, 1981).

Sequences with the same layout are processed together as a run, so time and memory depend on the
capacity and the number of groups, but not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7

# Later rounds of column generation gain very little. Stopping early is safe because every basis is
# a valid packing.
_MAX_PRICING_ROUNDS = 40

# The original lengths that round to one size, as [length, count] pairs, longest first.
_GroupMembers = deque[list[int]]


class Placement(NamedTuple):
    """Assignment of `n_pieces` equal-length pieces, from `first_rank`, to consecutive sequences.

    Starting at `first_sequence`, each sequence holds `per_sequence` pieces, laid out contiguously
    from `first_offset`.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(
    length_counts: Mapping[int, int],
    capacity: int,
    n_groups: int,
    small_piece_ratio: float,
) -> list[Placement]:
    """Compute placements for all pieces from the number of pieces of each length.

    1. Split pieces longer than `small_piece_ratio * capacity` into `n_groups` equally sized groups,
       and round each length up to its group's maximum.
    2. Solve a linear programme for the number of sequences per configuration of rounded sizes.
    3. Replace the rounded sizes with the original lengths, which frees some capacity.
    4. Place small pieces and those left over from fractional sequences using best-fit decreasing.
    """
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"every length must be from 1 to {capacity}")
    large_counts = {
        n: count
        for n, count in length_counts.items()
        if small_piece_ratio * capacity < n < capacity
    }
    groups = _build_linear_groups(large_counts, n_groups)
    demands = [sum(count for _, count in members) for members in groups.values()]
    plan = _PackingPlan(capacity)
    for sizes, n_sequences in _select_configurations(list(groups), demands, capacity):
        plan.substitute([groups[size] for size in sizes], n_sequences)
    for length in sorted(length_counts, reverse=True):
        plan.best_fit(length, length_counts[length] - plan.n_placed[length])
    return plan.placements


class _Run(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int

    def split(self, head_size: int) -> tuple["_Run", "_Run"]:
        tail = _Run(self.room, self.first + head_size, self.size - head_size)
        return self._replace(size=head_size), tail


class _PackingPlan:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self.n_placed: Counter[int] = Counter()
        self._capacity = capacity
        self._n_sequences = 0
        self._by_room: list[_Run] = []

    def substitute(self, slots: list[_GroupMembers], n_sequences: int) -> None:
        """Allocate sequences for one configuration and fill each slot from its group."""
        runs = [self._open(n_sequences)]
        for members in slots:
            filled_runs = []
            for run in runs:
                while run.size:
                    length, n_available = members[0]
                    assigned, run = run.split(min(run.size, n_available))
                    filled_runs.append(self._put(assigned, length, 1))
                    members[0][1] -= assigned.size
                    if assigned.size == n_available:
                        members.popleft()
            runs = filled_runs
        for run in runs:
            insort(self._by_room, run)

    def best_fit(self, length: int, n_pieces: int) -> None:
        """Place each piece in the fullest sequence that fits it, or in a new one if none does."""
        while n_pieces:
            idx = bisect_left(self._by_room, (length,))
            if idx < len(self._by_room):
                run = self._by_room.pop(idx)
            else:
                run = self._open(max(1, n_pieces // (self._capacity // length)))
            per_sequence = min(run.room // length, n_pieces)
            assigned, remaining = run.split(min(run.size, n_pieces // per_sequence))
            insort(self._by_room, self._put(assigned, length, per_sequence))
            if remaining.size:
                insort(self._by_room, remaining)
            n_pieces -= per_sequence * assigned.size

    def _open(self, n_sequences: int) -> _Run:
        self._n_sequences += n_sequences
        return _Run(self._capacity, self._n_sequences - n_sequences, n_sequences)

    def _put(self, run: _Run, length: int, per_sequence: int) -> _Run:
        rank = self.n_placed[length]
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length, rank, per_sequence * run.size, run.first, per_sequence, offset
            )
        )
        self.n_placed[length] += per_sequence * run.size
        return run._replace(room=run.room - per_sequence * length)


def _build_linear_groups(
    length_counts: Mapping[int, int], n_groups: int
) -> dict[int, _GroupMembers]:
    """Map each rounded size to its members, merging groups that round to the same size."""
    group_size = -(-sum(length_counts.values()) // n_groups)
    groups: dict[int, _GroupMembers] = defaultdict(deque)
    rounded_size, free_slots = 0, 0
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, group_size
            n_assigned = min(count, free_slots)
            groups[rounded_size].append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _select_configurations(
    sizes: list[int], demands: list[int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return the sizes and integer sequence count of each configuration in the LP solution."""
    if not sizes:
        return []
    basis, solution = _solve_cutting_stock_lp(
        np.array(sizes), np.array(demands, float), capacity
    )
    configurations = []
    unmet_demand = np.array(demands)
    for column, fractional_count in zip(basis.T.astype(int), solution):
        is_used = column > 0
        n_sequences = min(
            int(fractional_count + 0.01),
            int((unmet_demand[is_used] // column[is_used]).min()),
        )
        if n_sequences > 0:
            unmet_demand -= n_sequences * column
            configurations.append((np.repeat(sizes, column).tolist(), n_sequences))
    return configurations


def _solve_cutting_stock_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the sequences needed to meet `demands` by column generation (Gilmore and Gomory).

    Returns the basis, with one configuration per column, and the fractional sequence count of each.
    """
    basis = np.diag((capacity // sizes).astype(float))
    basis_inv = np.diag(1 / np.diag(basis))
    # Perturb the demands so the simplex method does not stall on degenerate pivots.
    solution = basis_inv @ (
        demands + np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        values = candidates @ dual_prices
        # Stop when close to Farley's lower bound: the current objective divided by the best value.
        if solution.sum() * (1 - 1 / values.max()) < 0.1:
            break
        for candidate in candidates[np.argsort(-values)]:
            if candidate @ dual_prices <= 1 + _TOLERANCE:
                continue
            nonzero_idx = np.flatnonzero(candidate)
            direction = basis_inv[:, nonzero_idx] @ candidate[nonzero_idx]
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                np.argmin(solution[eligible_rows] / direction[eligible_rows])
            ]
            pivot = direction[leaving]
            pivot_row = basis_inv[leaving] / pivot
            step_size = solution[leaving] / pivot
            affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            solution = np.maximum(solution - step_size * direction, 0)
            basis_inv[leaving], solution[leaving], basis[:, leaving] = (
                pivot_row,
                step_size,
                candidate,
            )
            dual_prices += (1 - direction.sum()) * pivot_row
    return basis, solution


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    best_item = np.zeros(capacity + 1, int)
    min_size = sizes.min()
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity - min_size + 1))
        residuals = capacities[:, None] - sizes
        values = np.where(
            residuals >= 0, best_value[np.maximum(residuals, 0)] + dual_prices, 0
        )
        best_value[capacities], best_item[capacities] = np.maximum(
            values.max(axis=1), 0
        ), values.argmax(axis=1)
    configurations = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(active := np.flatnonzero(best_value[free_capacity] > 0)):
        items = best_item[free_capacity[active]]
        configurations[active, items] += 1
        free_capacity[active] -= sizes[items]
    return configurations
