"""Compare 64-bit fingerprints by Hamming distance using bit slicing.

One machine word holds the same bit of 64 fingerprints, one per lane. The counters for a probe's
distances to such a block are bit-sliced too, so one bitwise operation updates all 64 lanes.
"""

from collections.abc import Iterator

import numpy as np

from fieldhouse.llm.batches import expand_counts

BITS = LANES = 64

_ALL_LANES = np.uint64(2**LANES - 1)
_PLANES_PER_ROUND = 8
_COMPARISON_BATCH_SIZE = 1 << 14


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def find_hamming_pairs(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints in the same bucket that differ in at most ``radius`` bits."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = np.packbits(unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        np.uint64
    )
    first_candidate = np.repeat(
        bucket_starts, np.diff(bucket_starts, append=len(fingerprints))
    )
    last_candidate = np.arange(len(fingerprints)) - 1
    # Each fingerprint probes the blocks that contain the earlier members of its bucket.
    all_probes, block_offsets = expand_counts(
        np.where(
            last_candidate >= first_candidate,
            last_candidate // LANES - first_candidate // LANES + 1,
            0,
        )
    )
    for start in range(0, len(all_probes), _COMPARISON_BATCH_SIZE):
        probes = all_probes[start : start + _COMPARISON_BATCH_SIZE]
        blocks = (
            first_candidate[probes] // LANES
            + block_offsets[start : start + _COMPARISON_BATCH_SIZE]
        )
        skip_low = np.maximum(first_candidate[probes] - blocks * LANES, 0).astype(
            np.uint64
        )
        skip_high = np.maximum(
            (blocks + 1) * LANES - 1 - last_candidate[probes], 0
        ).astype(np.uint64)
        candidate_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        matched_indices, match_masks = _find_lanes_within_radius(
            planes, fingerprints[probes], blocks, candidate_masks, radius
        )
        hit, lane = np.nonzero(unpack_bits(match_masks))
        yield probes[matched_indices[hit]], blocks[matched_indices[hit]] * LANES + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of probe-block comparisons with a match within ``radius``.

    The counters are initialized so that they overflow exactly when the radius is exceeded. A
    comparison exits early once all its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES * (initial_count >> i & 1))
        for i in range(counter_bits)
    ]
    active_indices = np.arange(len(probes))
    for start in range(0, BITS, _PLANES_PER_ROUND):
        for bit in range(start, start + _PLANES_PER_ROUND, 2):
            a, b = (
                planes[i][blocks] ^ (probes >> i & 1) * _ALL_LANES
                for i in (bit, bit + 1)
            )
            # A carry-save adder adds two planes at once. Its carry ripples through the higher bits.
            half_sum = a ^ b
            counters[0], carry = counters[0] ^ half_sum, a & b | counters[0] & half_sum
            for i in range(1, counter_bits):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            lane_masks = lane_masks & ~carry
        remaining = np.flatnonzero(lane_masks)
        active_indices, probes, blocks, lane_masks, *counters = (
            values[remaining]
            for values in (active_indices, probes, blocks, lane_masks, *counters)
        )
        if not len(remaining):
            break
    return active_indices, lane_masks
