"""Byte-pair encoding (BPE) merges for a single pre-token, in near-linear time.

Tokens are stored in a linked list indexed by byte position. The start position of each mergeable
pair is added to a bucket queue keyed by merge rank. A two-level bitmap indexes the buckets: each
leaf marks which of its 256 buckets are non-empty, and the root marks the non-zero leaves. Finding
the next rank therefore takes two find-first-set operations regardless of queue size. Neighbouring
entries invalidated by a merge are deleted lazily: they stay queued and are skipped when popped.
"""

from collections.abc import Callable, Mapping, Sequence
from heapq import heappop, heappush

_LEAF_RANKS = 256


def merger(
    byte_ids: Sequence[int],
    ranks: Mapping[tuple[int, int], int],
    merged_ids: Sequence[int],
) -> Callable[[bytes], list[int]]:
    """Build an encoder from bytes to token ids that merges the lowest rank first, leftmost on ties.

    Queue operations are inlined because function calls would cost as much as the operations.
    """
    # Map ranks to bitmap slots in reverse order so that bit_length acts as find-first-set.
    token_by_slot = merged_ids[::-1]
    tombstone = max(*byte_ids, *merged_ids) + 1
    pair_slots: list[dict[int, int]] = [{} for _ in range(tombstone + 1)]
    for (left_id, right_id), rank in ranks.items():
        pair_slots[left_id][right_id] = len(merged_ids) - 1 - rank
    bit_masks = [
        1 << bit for bit in range(max(_LEAF_RANKS, len(merged_ids) // _LEAF_RANKS + 1))
    ]
    leaves = [0] * len(bit_masks)
    buckets = [[] for _ in merged_ids]

    def merge(pre_token: bytes) -> list[int]:
        # A trailing sentinel makes the linked list circular, since index -1 is the last position.
        ids = [*map(byte_ids.__getitem__, pre_token), tombstone]
        next_pos = [*range(1, len(ids)), 0]
        prev_pos = [*range(-1, len(pre_token))]
        current_slots = [None] * len(ids)
        dirty_positions = range(len(pre_token) - 1)
        root = 0
        while True:
            for left in dirty_positions:
                slot = current_slots[left] = pair_slots[ids[left]].get(
                    ids[next_pos[left]]
                )
                if slot is not None:
                    leaf_idx = slot // _LEAF_RANKS
                    if not leaves[leaf_idx]:
                        root |= bit_masks[leaf_idx]
                    leaves[leaf_idx] |= bit_masks[slot % _LEAF_RANKS]
                    heappush(buckets[slot], left)

            while root:
                leaf_idx = root.bit_length() - 1
                bit_idx = leaves[leaf_idx].bit_length() - 1
                slot = leaf_idx * _LEAF_RANKS + bit_idx
                left = heappop(bucket := buckets[slot])
                if not bucket:
                    leaves[leaf_idx] ^= bit_masks[bit_idx]
                    if not leaves[leaf_idx]:
                        root ^= bit_masks[leaf_idx]
                if current_slots[left] == slot:
                    break
            else:
                return [token for token in ids if token != tombstone]

            right = next_pos[left]
            ids[left], ids[right], current_slots[right] = (
                token_by_slot[slot],
                tombstone,
                None,
            )
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            dirty_positions = prev_pos[left], left

    return merge
