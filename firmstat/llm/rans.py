"""Static range asymmetric numeral coding of token ids, many blocks at a time.

One frequency table serves all blocks of a file.  A block holds
``BLOCK_IDS`` ids, dealt over ``LANES`` interleaved coder states; the states at
its start are stored with it, so any block decodes without the others.  The
functions below run the lanes of many blocks as one numpy vector.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 20
LANES = 256
BLOCK_IDS = 1 << 16
STEPS = BLOCK_IDS // LANES
_LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63) and move 32 bits at a time
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE_BITS)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2**SCALE_BITS, at least 1 for each id that occurs."""
    present = np.flatnonzero(counts)
    scaled = np.zeros(len(counts), np.int64)
    if not len(present):
        return scaled
    free = (1 << SCALE_BITS) - len(present)
    scaled[present] = 1 + counts[present] * free // counts[present].sum()
    scaled[present[np.argmax(counts[present])]] += (1 << SCALE_BITS) - scaled.sum()
    return scaled


def encode_blocks(ids: np.ndarray, table: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per block its starting states and its words; the last block is filled up with the commonest id."""
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.full(blocks * BLOCK_IDS, np.argmax(table), ids.dtype)
    padded[: len(ids)] = ids
    steps = np.ascontiguousarray(padded.reshape(blocks, STEPS, LANES).transpose(1, 0, 2))
    starts = np.concatenate(([0], np.cumsum(table)[:-1])).astype(np.uint64)
    table = table.astype(np.uint64)
    state = np.full((blocks, LANES), _LOW)
    words = np.empty((STEPS, blocks, LANES), np.uint32)
    moved = np.empty((STEPS, blocks, LANES), bool)
    for step in range(STEPS - 1, -1, -1):
        share = table[steps[step]]
        full = state >= share << np.uint64(63 - SCALE_BITS)
        words[step], moved[step] = state & np.uint64(0xFFFFFFFF), full
        state = np.where(full, state >> _WORD, state)
        whole = state // share
        state = (whole << _BITS) + (state - whole * share) + starts[steps[step]]
    return [(state[b], words[:, b][moved[:, b]]) for b in range(blocks)]


def decode_blocks(blocks: list[tuple[np.ndarray, np.ndarray]], table: np.ndarray, dtype=np.uint32) -> np.ndarray:
    """The ids of whole blocks, filling included."""
    if not blocks:
        return np.empty(0, dtype)
    slots = np.repeat(np.arange(len(table), dtype=dtype), table)
    starts = np.concatenate(([0], np.cumsum(table)[:-1])).astype(np.uint64)
    table = table.astype(np.uint64)
    state = np.stack([state for state, _ in blocks])
    lengths = [len(words) for _, words in blocks]
    words = np.concatenate([*(words for _, words in blocks), np.zeros(1, np.uint32)])
    at = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)[:, None]
    out = np.empty((STEPS, len(blocks), LANES), dtype)
    for step in range(STEPS):
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        found = out[step] = slots[slot.astype(np.int64)]
        state = table[found] * (state >> _BITS) + slot - starts[found]
        empty = state < _LOW
        order = np.cumsum(empty, axis=1)
        next_word = words[np.where(empty, at + order - 1, len(words) - 1)]
        state = np.where(empty, state << _WORD | next_word, state)
        at = at + order[:, -1:]
    return out.transpose(1, 0, 2).reshape(-1)
