"""Weighted acyclic automata for counting symbol sequences, built one layer of arcs at a time.

On each arc, a *count transducer* outputs the number of occurrences of the prefix read so far.
A symbol is a byte string whose only space is its last byte. A *key*, the concatenated symbols of a
path, therefore sorts in the same order as the path. A zero-weight arc only connects to deeper
arcs; its key is counted elsewhere.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldhouse.llm.batches import build_binary_array, flatten_to_bytes, expand_counts

# Padding label for sequences shorter than the depth of the automaton.
END = -1


class _TreeLevel(NamedTuple):
    """A trie's arcs at one depth, sorted by key. ``parent`` indexes the previous layer's arcs."""

    parent: np.ndarray
    label: np.ndarray
    weight: np.ndarray


class _StateLevel(NamedTuple):
    """The out-degree of each state at one depth, and their arcs sorted by state and label."""

    degree: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    target: np.ndarray


@dataclass(frozen=True)
class PrefixTree:
    """A count transducer in the form of a trie. Labels index the sorted ``symbols``."""

    symbols: pa.Array
    layers: list[_TreeLevel]

    @classmethod
    def counting(
        cls, symbols: pa.Array, label_columns: Sequence[np.ndarray]
    ) -> "PrefixTree":
        """Build a trie that counts sequences and their prefixes, given one label column per depth.

        In sorted order, each sequence adds arcs only from where it diverges from the previous one.
        """
        order = _argsort_label_columns(label_columns, len(symbols))
        has_diverged = np.arange(len(order)) == 0
        last_arc = np.zeros(len(order), np.int32)
        layers = []
        for column in label_columns:
            labels = column[order]
            has_diverged[1:] |= labels[1:] != labels[:-1]
            is_new_arc = has_diverged & (labels != END)
            run_lengths = np.diff(np.flatnonzero(has_diverged), append=len(order))
            layers.append(
                _TreeLevel(
                    last_arc[is_new_arc],
                    labels[is_new_arc],
                    run_lengths[is_new_arc[has_diverged]],
                )
            )
            last_arc = np.cumsum(is_new_arc, dtype=np.int32) - 1
        return cls(symbols, layers)

    @classmethod
    def accepting(cls, keys: pa.Array) -> "PrefixTree":
        """Build a trie with a path for each key."""
        data, offsets = flatten_to_bytes(keys)
        symbol_ends = np.flatnonzero(data == ord(" ")) + 1
        symbols, labels = encode_symbols(
            build_binary_array(data, np.diff(symbol_ends, prepend=0))
        )
        key_index, depth = expand_counts(
            np.diff(np.searchsorted(symbol_ends, offsets, "right"))
        )
        label_columns = np.full((depth.max() + 1, len(keys)), END)
        label_columns[depth, key_index] = labels
        return cls.counting(symbols, label_columns)

    def entries(self) -> pa.Table:
        """Return the ``key`` and ``count`` of every arc with a positive weight."""
        empty_bytes = pa.scalar(b"", self.symbols.type)
        keys, tables = pa.repeat(empty_bytes, 1), []
        for parent, label, weight in self.layers:
            keys = pc.binary_join_element_wise(
                keys.take(parent), self.symbols.take(label), empty_bytes
            )
            tables.append(pa.table({"key": keys, "count": weight}).filter(weight > 0))
        return pa.concat_tables(tables)

    def cut(self, boundaries: Sequence[bytes]) -> Iterator[tuple[int, "PrefixTree"]]:
        """Range-partition the trie by key, yielding the ID and trie of each non-empty partition.

        ``boundaries`` must be sorted. Each is the inclusive lower bound of a partition.
        """
        layer_offsets = []
        for depth, layer in enumerate(self.layers):
            arcs, key_fn = range(len(layer.label)), partial(self._key, depth)
            layer_offsets.append(
                [
                    0,
                    *(
                        bisect_left(arcs, boundary, key=key_fn)
                        for boundary in boundaries
                    ),
                    len(arcs),
                ]
            )
        for partition_id, (starts, ends) in enumerate(
            pairwise(zip(*layer_offsets, strict=True))
        ):
            partition = self._between(starts, ends)
            if any(layer.weight.any() for layer in partition.layers):
                yield partition_id, partition

    def minimised(self) -> "Transducer":
        """Minimize the trie bottom-up, using a register to merge states with identical arcs."""
        used_labels = np.flatnonzero(
            np.bincount(np.concatenate([layer.label for layer in self.layers]))
        )
        label_map = np.empty(len(self.symbols), np.int64)
        label_map[used_labels] = np.arange(len(used_labels))
        n_states = [1, *(len(layer.label) for layer in self.layers)]
        target = np.zeros(n_states.pop(), np.int64)
        layers = []
        for parent, label, weight in reversed(self.layers):
            arcs = np.column_stack([label_map[label], weight, target])
            degree = np.bincount(parent, minlength=n_states.pop())
            bytes_per_arc = 3 * arcs.itemsize
            register = build_binary_array(
                arcs.ravel(), degree * bytes_per_arc
            ).dictionary_encode()
            distinct_states, offsets = flatten_to_bytes(register.dictionary)
            columns = distinct_states.view(np.int64).reshape(-1, 3).T
            layers.insert(0, _StateLevel(np.diff(offsets) // bytes_per_arc, *columns))
            target = register.indices.to_numpy()
        return Transducer(self.symbols.take(used_labels), layers)

    def _key(self, depth: int, arc: int) -> bytes:
        parent, label, _ = self.layers[depth]
        prefix = self._key(depth - 1, parent[arc]) if depth else b""
        return prefix + self.symbols[label[arc]].as_py()

    def _between(self, starts: Sequence[int], ends: Sequence[int]) -> "PrefixTree":
        """Slice each layer to a range of arcs.

        The arc just before a range is kept with zero weight if it is the parent of a retained arc.
        """
        layers = []
        for layer, start, end in zip(
            self.layers[::-1], starts[::-1], ends[::-1], strict=True
        ):
            first_arc = start
            if layers:
                first_arc = min([start, *layers[0].parent[:1]])
                layers[0] = layers[0]._replace(parent=layers[0].parent - first_arc)
            weight = np.append(
                np.zeros(start - first_arc, np.int64), layer.weight[start:end]
            )
            layers.insert(
                0,
                _TreeLevel(
                    layer.parent[first_arc:end], layer.label[first_arc:end], weight
                ),
            )
        return PrefixTree(self.symbols, layers)


@dataclass(frozen=True)
class Transducer:
    """A minimized count transducer with shared suffixes, used for shuffling and storage."""

    symbols: pa.Array
    layers: list[_StateLevel]

    def to_bytes(self) -> bytes:
        """Serialize the transducer.

        States are numbered in first-visit order, so only arcs that revisit a state store a target.
        """
        symbol_bytes, offsets = flatten_to_bytes(self.symbols)
        columns = [symbol_bytes, np.diff(offsets)]
        for degree, label, weight, target in self.layers:
            is_revisit = np.diff(np.maximum.accumulate(target), prepend=-1) == 0
            columns += [degree, label, weight, (target + 1) * is_revisit]
        return _compress_columns(columns)

    @classmethod
    def from_bytes(cls, payload: bytes) -> "Transducer":
        symbol_bytes, symbol_sizes, *columns = _decompress_columns(payload)
        layers = []
        for degree, label, weight, encoded_target in batched(columns, 4):
            target = (
                np.where(
                    encoded_target,
                    encoded_target,
                    np.cumsum(encoded_target == 0, dtype=np.int32),
                )
                - 1
            )
            layers.append(_StateLevel(degree, label, weight, target))
        return cls(
            build_binary_array(symbol_bytes, symbol_sizes.astype(np.int64)), layers
        )

    def compose(self, acceptor: PrefixTree) -> PrefixTree:
        """Return the acceptor's paths with this transducer's weights, or zero for missing paths."""
        label_map = (
            pc.index_in(acceptor.symbols, self.symbols).fill_null(END).to_numpy()
        )
        radix = len(self.symbols) + 1
        state = np.zeros(1, np.int64)
        layers = []
        for layer, (parent, label, _) in zip(
            self.layers, acceptor.layers, strict=False
        ):
            arc_codes = (
                np.repeat(np.arange(len(layer.degree)), layer.degree) * radix
                + layer.label
            )
            query_codes = state[parent] * radix + label_map[label]
            arc = (
                pc.index_in(query_codes, pa.array(arc_codes))
                .fill_null(len(arc_codes))
                .to_numpy()
            )
            # Paths missing from this transducer go to a dead state with no outgoing arcs.
            state = np.append(layer.target, -1).astype(np.int64)[arc]
            layers.append(
                _TreeLevel(
                    parent, label, np.append(layer.weight.astype(np.int64), 0)[arc]
                )
            )
        return PrefixTree(acceptor.symbols, layers)


def union(transducers: Sequence[Transducer], min_count: int = 0) -> PrefixTree:
    """Merge transducers by traversing them in lockstep and summing arc weights by key.

    An extension of a key never occurs more often than the key itself, so a path is pruned once its
    count falls below ``min_count``.
    """
    symbols, labels = encode_symbols(
        pa.concat_arrays([transducer.symbols for transducer in transducers])
    )
    symbol_offsets = np.cumsum(
        [0, *(len(transducer.symbols) for transducer in transducers)]
    )
    # Each cursor tracks an operand, a state in that operand, and its parent arc in the result.
    operand = np.arange(len(transducers))
    state = parent_arc = np.zeros_like(operand)
    layers = []
    for operand_layers in zip(
        *(transducer.layers for transducer in transducers), strict=True
    ):
        degree, label, weight, target = map(
            np.concatenate, zip(*operand_layers, strict=True)
        )
        state = (
            state
            + np.cumsum([0, *(len(layer.degree) for layer in operand_layers)])[operand]
        )
        cursor, arc_offset = expand_counts(degree[state].astype(np.int64))
        arc = (np.cumsum(degree, dtype=np.int64)[state] - degree[state])[
            cursor
        ] + arc_offset
        operand = operand[cursor]
        arc_codes = (
            parent_arc[cursor] * len(symbols)
            + labels[symbol_offsets[operand] + label[arc]]
        )
        arc_codes, merged_arc = np.unique_inverse(arc_codes)
        total_weight = np.zeros(len(arc_codes), np.int64)
        np.add.at(total_weight, merged_arc, weight[arc].astype(np.int64))
        keep_mask = (total_weight >= min_count) | (total_weight == 0)
        layers.append(
            _TreeLevel(
                *np.divmod(arc_codes[keep_mask], len(symbols)), total_weight[keep_mask]
            )
        )
        is_active = keep_mask[merged_arc]
        parent_arc = (np.cumsum(keep_mask) - 1)[merged_arc[is_active]]
        operand = operand[is_active]
        state = target[arc[is_active]]
    return PrefixTree(symbols, layers)


def encode_symbols(occurrences: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode symbols, returning the sorted dictionary and each occurrence's label."""
    encoded = occurrences.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    labels = np.empty(len(order), np.int32)
    labels[order] = np.arange(len(order))
    return encoded.dictionary.take(order), labels[encoded.indices.to_numpy()]


def _argsort_label_columns(columns: Sequence[np.ndarray], n_symbols: int) -> np.ndarray:
    """Return the indices that sort the label sequences lexicographically.

    Labels are packed into one int64 sort key, which is replaced by its dense rank whenever the
    next column would overflow it.
    """
    radix = n_symbols + 1
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        if (int(codes.max(initial=0)) + 1) * radix > np.iinfo(np.int64).max:
            codes = np.unique_inverse(codes).inverse_indices
        codes = codes * radix + (column - END)
    return np.argsort(codes)


def _compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Downcast non-negative integer columns, split them into byte planes and compress with zstd."""
    widths = [np.min_scalar_type(column.max(initial=0)).itemsize for column in columns]
    byte_planes = b"".join(
        column.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
        for column, width in zip(columns, widths, strict=True)
    )
    header = np.array([len(columns), *widths, *map(len, columns)], "<u4")
    return header.tobytes() + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_columns(payload: bytes) -> list[np.ndarray]:
    header = np.frombuffer(
        payload, "<u4", 1 + 2 * int.from_bytes(payload[:4], "little")
    )
    widths, lengths = header[1:].astype(np.int64).reshape(2, -1)
    ends = np.cumsum(widths * lengths)
    byte_planes = np.frombuffer(
        pa.decompress(payload[header.nbytes :], ends[-1], "zstd"), np.uint8
    )
    return [
        column_bytes.reshape(width, -1).T.flatten().view(f"<u{width}")
        for column_bytes, width in zip(
            np.split(byte_planes, ends[:-1]), widths, strict=True
        )
    ]
