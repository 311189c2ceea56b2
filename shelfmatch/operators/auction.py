"""In-memory auction algorithm for the vector pairs of one task (Bertsekas and Castanon, 1989 and 1992).

Every vector has a capacity (its copies) and a price, and every pair is assigned a number of ``units``. Bidding
maintains epsilon-complementary slackness: a pair with units has a weight of at least the sum of its two prices,
and a pair with spare capacity exceeds that sum by at most ``epsilon``. The optimality gap is then at most
``epsilon`` per link, plus the prices of the unmatched copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class _MarketSide:
    """State of one side's vectors, indexed from 0. ``of`` maps each pair index to its vector index."""

    def __init__(self, pairs: pa.Table, side: str):
        _, first_indices, self.of, self._degrees = np.unique(
            pairs[f"{side}_vector"].to_numpy(),
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        self.copies, self.prices = (
            pairs[f"{side}_{name}"].to_numpy()[first_indices]
            for name in ("copies", "price")
        )
        self.free = self.copies.copy()
        np.subtract.at(self.free, self.of, pairs["units"].to_numpy())
        self._pairs, self._ends = np.argsort(self.of, kind="stable"), np.cumsum(
            self._degrees
        )

    def pairs_of(self, vectors: np.ndarray) -> np.ndarray:
        degrees = self._degrees[vectors]
        offsets = np.repeat(self._ends[vectors] - np.cumsum(degrees), degrees)
        return self._pairs[offsets + np.arange(len(offsets))]


class Market:
    """Auction state for a table of vector pairs.

    Each pair has a weight (``billionths``), a tie-breaker in [0, 1) (``luck``), ``units``, and each side's vector,
    copies and price.
    """

    def __init__(self, pairs: pa.Table):
        self._pairs = pairs
        self._sides = {side: _MarketSide(pairs, side) for side in ("left", "right")}
        self._units = pairs["units"].to_numpy().copy()
        self._limits = np.minimum(
            pairs["left_copies"].to_numpy(), pairs["right_copies"].to_numpy()
        )

    def restart(self) -> None:
        """Reset all units and the left prices. The right prices are kept as a warm start for a smaller epsilon."""
        self._change(np.arange(len(self._units)), -self._units)
        self._sides["left"].prices[:] = np.inf

    def bid(self, side: str, epsilon: float) -> int:
        """Run bidding until no unmatched copy on ``side`` has a positive price, and return the number of rounds.

        In each round, a bidder takes its best pairs and lowers its own price until the next best is equally good.
        """
        buyers, sellers = self._roles(side)
        weights, n_rounds = self._worth(epsilon), 0
        active_buyers = np.flatnonzero(buyers.free > 0)
        while len(active_buyers := active_buyers[buyers.prices[active_buyers] > 0]):
            pairs = buyers.pairs_of(active_buyers)
            gains, capacity = (
                weights[pairs] - sellers.prices[sellers.of[pairs]],
                self._limits[pairs] - self._units[pairs],
            )
            pairs, gains, capacity = (
                values[(gains > 0) & (capacity > 0)]
                for values in [pairs, gains, capacity]
            )
            bid_units = _select_top_units(
                buyers.of[pairs], gains, capacity, buyers.free
            )
            buyers.prices[active_buyers] = 0
            np.maximum.at(
                buyers.prices,
                buyers.of[pairs[bid_units < capacity]],
                gains[bid_units < capacity] - epsilon / 2,
            )
            self._change(pairs[bid_units > 0], bid_units[bid_units > 0])
            active_buyers = self._keep_best_bids(
                side, weights, np.unique(sellers.of[pairs[bid_units > 0]])
            )
            n_rounds += 1
        return n_rounds

    def settle(self, side: str, epsilon: float) -> None:
        """Resolve conflicting bids that ``side`` placed in separate markets."""
        _, sellers = self._roles(side)
        self._keep_best_bids(side, self._worth(epsilon), np.arange(len(sellers.copies)))

    def table(self) -> pa.Table:
        """Return the pairs with their current units and prices."""
        updated_columns = {
            f"{name}_price": side.prices[side.of] for name, side in self._sides.items()
        } | {"units": self._units}
        return pa.table(
            {
                name: updated_columns.get(name, self._pairs[name])
                for name in self._pairs.column_names
            }
        )

    def _keep_best_bids(
        self, side: str, weights: np.ndarray, seller_indices: np.ndarray
    ) -> np.ndarray:
        """Keep each sold-out seller's highest bids, set its price to the lowest of them, and return outbid buyers."""
        buyers, sellers = self._roles(side)
        sold_out = seller_indices[sellers.free[seller_indices] <= 0]
        pairs = sellers.pairs_of(sold_out)
        pairs = pairs[self._units[pairs] > 0]
        bids = weights[pairs] - buyers.prices[buyers.of[pairs]]
        current_units = self._units[pairs]
        accepted_units = _select_top_units(
            sellers.of[pairs], bids, current_units, sellers.copies
        )
        sellers.prices[sold_out] = np.inf
        np.minimum.at(
            sellers.prices,
            sellers.of[pairs[accepted_units > 0]],
            bids[accepted_units > 0],
        )
        self._change(pairs, accepted_units - current_units)
        return np.unique(buyers.of[pairs[accepted_units < current_units]])

    def _roles(self, side: str) -> tuple[_MarketSide, _MarketSide]:
        return self._sides[side], self._sides[opposite_side(side)]

    def _worth(self, epsilon: float) -> np.ndarray:
        # Half of epsilon is the minimum bid increment. The other half is jitter that spreads bidders over tied pairs.
        return self._pairs["billionths"].to_numpy() + self._pairs["luck"].to_numpy() * (
            epsilon / 2
        )

    def _change(self, pairs: np.ndarray, deltas: np.ndarray) -> None:
        self._units[pairs] += deltas
        for side in self._sides.values():
            np.subtract.at(side.free, side.of[pairs], deltas)


def opposite_side(side: str) -> str:
    return "right" if side == "left" else "left"


def _select_top_units(
    vectors: np.ndarray, values: np.ndarray, available: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Select each vector's highest-valued ``available`` units, up to its limit, and return the count per pair."""
    order = np.lexsort((-values, vectors))
    vectors = vectors[order]
    available = available[order]
    prefix_sums = np.cumsum(available) - available
    selected = np.empty_like(available)
    selected[order] = np.clip(
        limits[vectors] - prefix_sums + prefix_sums[np.searchsorted(vectors, vectors)],
        0,
        available,
    )
    return selected
