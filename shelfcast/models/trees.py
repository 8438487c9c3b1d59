"""NumPy implementation of the per-series random forest (Breiman, *Random Forests*, 2001).

A series has only a few hundred rows, too few to vectorize efficiently node by node. All trees are therefore grown
together, one level at a time, and each step processes every open node of every tree in a few array operations.
A *sample* is one row within one tree's bootstrap sample.

Jobs train the same forests faster with `fit_series_forest`, which is tested against `train_forest` bit for bit.
"""

import zlib
from collections.abc import Iterator
from functools import cache
from itertools import count, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEAF = -1

# Approximate number of (row, tree) pairs per batch, which bounds memory for long series.
_MAX_ITEMS_PER_BATCH = 60_000

# Number of precomputed random column permutations; each node uses one of them.
_NUM_COLUMN_PERMUTATIONS = 1021

# Knuth's 64-bit linear congruential multiplier, used to derive child seeds from a node's seed.
_LCG_MULTIPLIER = 6364136223846793005

# Gains are single precision, so those within roughly this relative tolerance are treated as tied.
_TIE_TOLERANCE = 1e-5

# The packed labels of a whole bootstrap sample sum to less than 2 to this power.
_PACKED_LABEL_BITS = 62

# Number of levels traversed between checks for rows that have reached a leaf.
_LEVELS_PER_PASS = 4

# Just below the largest block size for which glibc adjusts how much freed memory it retains.
_SCRATCH_BYTES = 30 << 20

# Serialized forests without this prefix were compressed with zlib.
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"

_ArrayPair = tuple[np.ndarray, np.ndarray]


class Forest(NamedTuple):
    """Forest nodes in level order, roots first. The k-th split's children are node ``trees + 2k`` and the next.

    ``feature`` is the node's split column, or LEAF; ``value`` is its threshold, or a leaf's mean label.
    """

    feature: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf value averaged over all trees."""
        is_split = self.feature != LEAF
        trees = len(is_split) - 2 * np.count_nonzero(is_split)
        # Leaves point to themselves, so further traversal steps are no-ops for rows that have reached one.
        left_child = np.where(
            is_split, trees + 2 * (is_split.cumsum() - 1), np.arange(len(is_split))
        )
        column = np.maximum(self.feature, 0, dtype=np.intp)
        threshold = np.where(is_split, self.value, np.inf)
        predictions = []
        for batch in np.array_split(
            features, 1 + len(features) * trees // _MAX_ITEMS_PER_BATCH
        ):
            values = batch.T.ravel()
            offset = column * len(batch)
            current, row = _init_root_assignments(trees, len(batch))
            node = current.copy()
            active = np.arange(len(current))
            while len(active):
                for _ in range(_LEVELS_PER_PASS):
                    current = _take(left_child, current) + _exceeds_threshold(
                        values, offset, threshold, current, row
                    )
                node[active] = current
                non_leaf = _take(is_split, current).nonzero()[0]
                current = _take(current, non_leaf)
                row = _take(row, non_leaf)
                active = _take(active, non_leaf)
            leaves = _take(self.value, node).reshape(-1, trees)
            predictions.append(
                np.clip(leaves.mean(axis=1), leaves.min(axis=1), leaves.max(axis=1))
            )
        return np.concatenate(predictions)

    def to_bytes(self) -> bytes:
        raw = self.value.astype("<f8").tobytes() + self.feature.astype("<i2").tobytes()
        return pa.compress(raw, "zstd", asbytes=True)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        is_zstd = data.startswith(_ZSTD_MAGIC)
        raw = (
            pa.input_stream(pa.py_buffer(data), "zstd").read()
            if is_zstd
            else zlib.decompress(data)
        )
        value = np.frombuffer(raw, "<f8", count=len(raw) // 10)
        return cls(np.frombuffer(raw, "<i2", offset=value.nbytes), value)


def train_forest(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int,
    seed: int,
    feature_share: float = 1.0,
    max_depth: int | None = None,
    only_for: np.ndarray | None = None,
    gains: np.ndarray | None = None,
) -> Forest:
    """Train squared-error trees on bootstrap samples, considering ``feature_share`` of the columns per split.

    All-NaN columns are ignored. If the rows to predict are known in advance, pass them as ``only_for`` to skip
    branches that none of them reaches; their predictions are exactly the same.
    If ``gains`` is given, each split's reduction in squared error is added in place to its column's entry.
    """
    _enable_malloc_reuse()
    rng = np.random.default_rng(seed)
    table = _TrainingTable(features, labels, feature_share, rng)
    batch_size = max(1, _MAX_ITEMS_PER_BATCH // len(labels))
    batches = (
        _BootstrapSamples(table, min(batch_size, trees - start), rng)
        for start in range(0, trees, batch_size)
    )
    batch_levels = [list(batch.levels(max_depth, only_for, gains)) for batch in batches]
    levels = [part for level in zip_longest(*batch_levels) for part in level if part]
    return Forest(*map(np.concatenate, zip(*levels)))


class _TrainingTable:
    """Training data indexed for the split search.

    ``amounts`` holds the *packed labels*: each row's label in fixed point, with a weight of 1 in the low bits. One
    integer sum then gives both the label total and the weight of any set of samples. The result is exact and
    independent of any other samples summed in the same operation.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        feature_share: float,
        rng: np.random.Generator,
    ):
        usable = np.flatnonzero(~np.isnan(features).all(axis=0))
        self.columns = np.ascontiguousarray(features.T)
        self.lowest = float(labels.min())
        label_range = float(labels.max()) - self.lowest
        if not (
            len(usable)
            and np.isfinite(features[:, usable]).all()
            and np.isfinite(label_range)
        ):
            raise ValueError("training rows hold a missing or infinite value")

        weight_bits = len(labels).bit_length()
        self.weight_mask = (1 << weight_bits) - 1
        self.exponent = _PACKED_LABEL_BITS - weight_bits - np.frexp(label_range)[1]
        self.amounts = (
            np.ldexp(labels - self.lowest, self.exponent).astype(np.int64)
            & ~self.weight_mask
        ) | 1

        # Numeric features (``measures``) are scanned in sorted order; the first usable column always counts as one.
        # 0/1 indicators are stored sparsely as each row's nonzero indices, padded with the last index plus one.
        is_numeric = ~np.isin(features[:, usable], (0, 1)).all(axis=0) | (
            usable == usable[0]
        )
        self.measures = usable[is_numeric]
        self.indicators = usable[~is_numeric]
        padding = len(self.indicators)
        nonzero_indices = np.sort(
            np.where(features[:, self.indicators] == 1, np.arange(padding), padding)
        )
        self.ones = nonzero_indices[:, (nonzero_indices < padding).any(axis=0)].T

        self.turns = (
            rng.random((len(usable), _NUM_COLUMN_PERMUTATIONS))
            .argsort(axis=0)
            .astype(np.float32)
        )
        self.discounts = 1 - _TIE_TOLERANCE * self.turns
        self.searched = np.concatenate([self.measures, self.indicators, [LEAF]])
        self.tried = max(1, int(feature_share * len(usable)))

    def weight(self, packed_sum: np.ndarray) -> np.ndarray:
        return packed_sum.astype(np.int32) & self.weight_mask

    def mean_label(self, packed_sum: np.ndarray) -> np.ndarray:
        weight = self.weight(packed_sum)
        return self.lowest + np.ldexp((packed_sum - weight) / weight, -self.exponent)

    def gain(
        self, child_sum: np.ndarray, total: np.ndarray, node: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the squared-error reduction of splitting ``child_sum`` off ``total``, or 0 if a child is empty.

        Both are sums of packed labels. ``child_sum`` has one column per node, or per entry of ``node``.
        """
        total_weight = self.weight(total).astype(np.float32)
        mean = total.astype(np.float32) / total_weight
        if node is not None:
            total_weight = _take(total_weight, node)
            mean = _take(mean, node)
        child_weight = self.weight(child_sum).astype(np.float32)
        gain = child_sum.astype(np.float32)
        weight_product = total_weight - child_weight
        weight_product *= child_weight
        child_weight *= mean
        gain -= child_weight
        gain *= gain
        gain += 1
        gain *= weight_product > 0
        weight_product += 1e-30
        gain /= weight_product
        return gain

    def choose(self, gain: np.ndarray, node_seeds: np.ndarray) -> np.ndarray:
        """Return the index into ``gain`` of each node's best candidate column, or LEAF if none can split it.

        Each node evaluates its share of the columns in random order, and continues past it until a split is found.
        Ties go to the column evaluated first.
        """
        permutation = node_seeds % _NUM_COLUMN_PERMUTATIONS
        if self.tried < len(gain):
            rank = _take(self.turns, permutation, axis=1)
            first_valid_rank = (rank + np.float32(len(rank)) * (gain == 0)).min(axis=0)
            gain = gain * (rank <= np.maximum(first_valid_rank, self.tried - 1))
        gain = gain * _take(self.discounts, permutation, axis=1)
        # With reversed indices, the first best row has the largest index. Taking that max is faster than argmax.
        best = gain.max(axis=0)
        reverse_idx = np.arange(len(gain), 0, -1, dtype=np.int16)[:, None]
        return np.where(
            best > 0,
            len(gain) - ((gain == best) * reverse_idx).max(axis=0).astype(np.intp),
            LEAF,
        )


class _BootstrapSamples:
    """Bootstrap samples for a batch of trees."""

    def __init__(self, table: _TrainingTable, trees: int, rng: np.random.Generator):
        num_rows = len(table.amounts)
        counts = np.bincount(
            (
                rng.integers(num_rows, size=(num_rows, trees))
                + num_rows * np.arange(trees)
            ).ravel()
        )
        self.table = table
        self.luck = rng.integers(1 << 62, size=trees)
        in_bag = (counts > 0).nonzero()[0]
        self.tree = in_bag // num_rows
        counts = _take(counts, in_bag)
        self.row = in_bag - num_rows * self.tree
        self.amount = counts * _take(table.amounts, self.row)

        # Each sample has one lookup *slot* (``places``) per numeric feature, given by its row's rank and draw count.
        # All trees share the slots, so the lookup tables stay in the CPU cache.
        values = table.columns[table.measures]
        multiplicities = np.arange(1, counts.max() + 1)
        order = values.argsort(kind="stable")
        base_slots = (
            order.argsort() + num_rows * np.arange(len(values))[:, None]
        ) * len(multiplicities)
        self.places = _take(base_slots.astype(np.uint32), self.row, axis=1) + (
            counts - 1
        ).astype(np.uint32)
        self.value_at = (
            np.take_along_axis(values, order, axis=1)
            .repeat(len(multiplicities))
            .astype(float)
        )
        self.amount_at = np.outer(_take(table.amounts, order), multiplicities).ravel()

    def levels(
        self,
        max_depth: int | None,
        only_for: np.ndarray | None,
        gains: np.ndarray | None = None,
    ) -> Iterator[Forest]:
        """Yield the nodes level by level. A node's seed derives from its parent's, so no other branch affects it."""
        table, node_seeds = self.table, self.luck
        node = self.tree
        sample = np.arange(len(self.tree))
        row = self.row
        total = np.zeros(len(node_seeds), np.int64)
        np.add.at(total, node, self.amount)
        query_columns = (
            table.columns[:, :0]
            if only_for is None
            else np.ascontiguousarray(only_for.T)
        )
        query_node, query_row = _init_root_assignments(
            len(node_seeds), query_columns.shape[1]
        )
        # A node with no valid split passes its samples to two placeholder children that are not part of the forest.
        in_forest = np.ones(len(node_seeds), bool)
        for depth in count():
            is_open = in_forest & self._labels_differ(node, row, total)
            if only_for is not None:
                is_queried = np.zeros_like(is_open)
                is_queried[query_node] = True
                is_open &= is_queried
            feature = np.full(len(node_seeds), LEAF)
            value = table.mean_label(total)
            open_nodes = is_open.nonzero()[0]
            if depth == max_depth or not len(open_nodes):
                yield Forest(feature[in_forest], value[in_forest])
                return

            new_index = np.zeros(len(node_seeds), np.intp)
            new_index[open_nodes] = np.arange(len(open_nodes))
            node, sample = _filter_by_nodes(is_open, new_index, node, sample)
            row = _take(self.row, sample)
            total = _take(total, open_nodes)
            node_seeds = _take(node_seeds, open_nodes)
            column, threshold, left_sum = self._split(
                node, sample, row, total, node_seeds
            )
            is_split = column != LEAF
            feature[open_nodes], value[open_nodes[is_split]] = (
                column,
                threshold[is_split],
            )
            yield Forest(feature[in_forest], value[in_forest])

            in_forest = _interleave_children(is_split, is_split)
            total = np.where(
                in_forest, _interleave_children(left_sum, total - left_sum), 1
            )
            node_seeds = (
                _interleave_children(node_seeds + 1, node_seeds + 2) * _LCG_MULTIPLIER
            )
            node = _route_to_children(table.columns, column, threshold, node, row)
            if gains is not None:
                child_sums = total[in_forest].reshape(-1, 2)
                mean_diff = np.diff(table.mean_label(child_sums)).ravel()
                np.add.at(
                    gains,
                    column[is_split],
                    mean_diff**2 / (1 / table.weight(child_sums)).sum(axis=1),
                )
            if only_for is not None:
                query_node, query_row = _filter_by_nodes(
                    is_open, new_index, query_node, query_row
                )
                query_node = _route_to_children(
                    query_columns, column, threshold, query_node, query_row
                )

    def _labels_differ(
        self, node: np.ndarray, row: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        """Return whether each node is impure, i.e. its mean label exceeds its minimum label."""
        min_label = total.copy()
        np.minimum.at(min_label, node, _take(self.table.amounts, row))
        return total > min_label * self.table.weight(total)

    def _split(
        self,
        node: np.ndarray,
        sample: np.ndarray,
        row: np.ndarray,
        total: np.ndarray,
        node_seeds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best split column (LEAF if there is none), threshold and left child's packed sum."""
        table = self.table
        num_numeric = len(self.table.measures)
        sorted_node, starts, slots = self._in_order(node, sample, len(total))
        values = _take(self.value_at, slots)
        left_sums = _take(self.amount_at, slots)
        # Subtract each node's total from the next node's first sample to reset the cumulative sum there.
        for packed_labels in left_sums:
            packed_labels[starts[1:]] -= total[:-1]
        left_sums = left_sums.cumsum(axis=1)
        split_gain = table.gain(left_sums, total, sorted_node)
        split_gain.ravel()[:-1] *= values.ravel()[:-1] != values.ravel()[1:]
        indicator_sums = self._indicator_amounts(node, sample, row, len(total))
        # Gains are non-negative, so they sort like their int32 bit patterns, whose maximum is faster to compute.
        best_gain = np.maximum.reduceat(split_gain.view(np.int32), starts, axis=1).view(
            np.float32
        )
        choice = table.choose(
            np.concatenate([best_gain, table.gain(indicator_sums[:-1], total)]),
            node_seeds,
        )

        flat_idx = choice * len(total) + np.arange(len(total))
        numeric_nodes = ((choice != LEAF) & (choice < num_numeric)).nonzero()[0]
        target_gain = np.full(len(total), -1, np.float32)
        target_gain[numeric_nodes] = _take(best_gain, _take(flat_idx, numeric_nodes))
        best_splits = (
            (split_gain == _take(target_gain, sorted_node)).ravel().nonzero()[0]
        )
        split_idx = _take(
            best_splits,
            best_splits.searchsorted(
                _take(choice * len(sample) + starts, numeric_nodes)
            ),
        )
        lower = _take(values, split_idx)
        upper = _take(values, split_idx + 1)
        threshold = np.full(len(total), 0.5)
        left = total - indicator_sums.take(flat_idx - best_gain.size, mode="clip")
        threshold[numeric_nodes] = np.minimum(
            lower / 2 + upper / 2, np.nextafter(upper, lower)
        )
        left[numeric_nodes] = _take(left_sums, split_idx)
        return _take(table.searched, choice), threshold, left

    def _in_order(
        self, node: np.ndarray, sample: np.ndarray, num_nodes: int
    ) -> tuple[np.ndarray, ...]:
        """Sort samples by node and slot; return their nodes, each node's start offset and the slots per feature."""
        slot_bits = len(self.value_at).bit_length()
        key_dtype = np.min_scalar_type(num_nodes << slot_bits)
        keys = (node.astype(key_dtype) << slot_bits) | _take(
            self.places, sample, axis=1
        )
        keys.sort()
        sorted_node = keys[0] >> slot_bits
        is_start = np.ones(len(node), bool)
        np.not_equal(sorted_node[1:], sorted_node[:-1], out=is_start[1:])
        keys &= (1 << slot_bits) - 1
        return sorted_node.astype(np.intp), is_start.nonzero()[0], keys.astype(np.intp)

    def _indicator_amounts(
        self, node: np.ndarray, sample: np.ndarray, row: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        """Sum the packed labels where each indicator is 1, in an array of shape (indicators + padding, nodes)."""
        sums = np.zeros((len(self.table.indicators) + 1, num_nodes), np.int64)
        packed = _take(self.amount, sample)
        for indicator in self.table.ones:
            flat_idx = _take(indicator * num_nodes, row)
            flat_idx += node
            np.add.at(sums.ravel(), flat_idx, packed)
        return sums


@cache
def _enable_malloc_reuse() -> None:
    """Allocate and free a large block so that glibc reuses memory for temporary arrays instead of remapping it."""
    np.empty(_SCRATCH_BYTES, np.uint8)


def _take(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Gather values at indices known to be valid. NumPy's bounds check would cost more than the lookup."""
    return values.take(indices, axis, mode="wrap")


def _init_root_assignments(trees: int, num_rows: int) -> _ArrayPair:
    """Return the root node and row index of every (row, tree) pair, ordered by row."""
    return np.tile(np.arange(trees), num_rows), np.arange(num_rows).repeat(trees)


def _filter_by_nodes(
    node_mask: np.ndarray, new_index: np.ndarray, node: np.ndarray, ids: np.ndarray
) -> _ArrayPair:
    """Keep the samples or rows at nodes selected by ``node_mask``; return their reindexed nodes and their ids."""
    selected = _take(node_mask, node).nonzero()[0]
    if len(selected) < len(node):
        node = _take(node, selected)
        ids = _take(ids, selected)
    return _take(new_index, node), ids


def _exceeds_threshold(
    values: np.ndarray,
    offset: np.ndarray,
    threshold: np.ndarray,
    node: np.ndarray,
    row: np.ndarray,
) -> np.ndarray:
    """Return whether each row exceeds its node's threshold. A node's split column starts at its ``offset``."""
    flat_idx = _take(offset, node)
    flat_idx += row
    return _take(values, flat_idx) > _take(threshold, node)


def _route_to_children(
    columns: np.ndarray,
    column: np.ndarray,
    threshold: np.ndarray,
    node: np.ndarray,
    row: np.ndarray,
) -> np.ndarray:
    """Return each row's child index: ``2 * node`` for the left child, ``2 * node + 1`` for the right."""
    child = node + node
    child += _exceeds_threshold(
        columns, np.maximum(column, 0) * columns.shape[1], threshold, node, row
    )
    return child


def _interleave_children(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Interleave the left and right children's values in node order."""
    interleaved = np.empty(2 * len(left), left.dtype)
    interleaved[::2], interleaved[1::2] = left, right
    return interleaved
