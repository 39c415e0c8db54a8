"""Suffix arrays by difference covers.

Two thirds of the suffixes, those that start at places not divisible by three, are ranked by as many symbols
as fit into one number. Where ranks repeat, each is joined with the ranks that follow it at a distance
divisible by three, which stand for several times as many symbols, until all differ or enough symbols are
compared. The remaining suffixes follow from their first symbol and the rank of the next suffix, and are merged in.
"""

from __future__ import annotations

import numpy as np

#: Bits of the numbers that symbols and ranks are packed into.
PACKED_BITS = 62


def ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct ones, from 1 on."""
    order = np.argsort(keys)
    keys = keys[order]
    result = np.empty(len(keys), np.int64)
    result[order] = np.cumsum(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return result


def bits_of(values: np.ndarray) -> int:
    return max(1, int(values.max(initial=0)).bit_length())


def sample_ranks(text: np.ndarray, pairs: np.ndarray, count: int, needed: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes at needed places by `depth` symbols or more; 0 behind the end and where 3 divides the place.

    text and pairs (see suffix_array) have zeros behind the `count` symbols.
    """
    bits, covered = bits_of(text), 2
    packed = pairs[:count]
    for covered in range(3, 3 + (PACKED_BITS - bits_of(pairs)) // bits):
        packed = packed << bits | text[covered - 1 : covered - 1 + count]
    sample = np.flatnonzero(np.arange(count) % 3)
    result = np.zeros(count + 3, np.int64)
    result[sample] = ranks(packed[sample])
    while covered < depth and int(result.max()) < len(sample):
        bits, step = bits_of(result), covered // 3 * 3
        joined = PACKED_BITS // bits
        covered += (joined - 1) * step
        # Ranks of the last round are not joined again, so only needed places get one.
        places = needed if covered >= depth else sample
        keys = result[places]
        for i in range(1, joined):
            keys = keys << bits | result[np.minimum(places + i * step, count)]
        result = np.zeros(count + 3, np.int64)
        result[places] = ranks(keys)
    return result


def suffix_array(symbols: np.ndarray, places: np.ndarray | None = None, depth: int | None = None) -> np.ndarray:
    """Places of the symbols (integers from 0 to below 2 ** 30) in the order of the suffixes that start there.

    Only the given places are put in order, in place of all. Suffixes that agree in their first `depth` symbols
    may come in any order among themselves.
    """
    count = len(symbols)
    places = np.arange(count) if places is None else places
    text = np.r_[np.asarray(symbols, np.int64) + 1, np.zeros(PACKED_BITS, np.int64)]
    pairs = text[:-1] << bits_of(text) | text[1:]
    if 2 * bits_of(text) + max(bits_of(text), count.bit_length()) > PACKED_BITS:
        pairs = ranks(pairs) - 1
    rest, first, second = (places[places % 3 == i] for i in range(3))
    needed = np.zeros(count + 3, bool)
    for some in (first, second, rest + 1, rest + 2, first + 1, second + 2):
        needed[some] = True
    rank = sample_ranks(text, pairs, count, np.flatnonzero(needed[:count]), depth or count)
    sampled = np.r_[first, second]
    sampled = sampled[np.argsort(rank[sampled])]
    bits = bits_of(rank)
    by_next = text[rest] << bits | rank[rest + 1]
    own = np.argsort(by_next)
    rest, by_next = rest[own], by_next[own]
    # These keys compare more than `depth` symbols, so what is equal up to there needs sorting once more.
    by_second = np.sort(pairs[rest] << bits | rank[rest + 2])
    before = np.searchsorted(np.sort(text[first] << bits | rank[first + 1]), by_next) + np.searchsorted(
        np.sort(pairs[second] << bits | rank[second + 2]), by_second
    )
    result = np.empty(len(places), np.int64)
    taken = before + np.arange(len(rest))
    free = np.ones(len(places), bool)
    free[taken] = False
    result[taken] = rest
    result[free] = sampled
    return result


def least_holder(symbols: np.ndarray, holders: np.ndarray, window: int, places: np.ndarray | None = None) -> np.ndarray:
    """For each of the places (all by default), the least holder of one where the same `window` symbols (from 1 on) start.

    Neighbours in the suffix array are compared on their first `window` symbols; runs of equal ones are
    the places where one string starts.
    """
    order = suffix_array(symbols, places, window)
    bits = int(symbols.max()).bit_length()
    together = max(1, min(window, PACKED_BITS // bits))
    # As many symbols in a row as fit into one number are compared at once.
    padded = np.r_[symbols, np.zeros(window + together, np.int64)]
    packed = np.zeros(len(symbols) + window, np.int64)
    for i in range(together):
        packed = packed << bits | padded[i : i + len(packed)]
    equal = np.ones(len(order) - 1, bool)
    open_pairs = np.arange(len(order) - 1)
    for i in [*range(0, window - together, together), window - together]:
        same = packed[order[open_pairs] + i] == packed[order[open_pairs + 1] + i]
        equal[open_pairs[~same]] = False
        open_pairs = open_pairs[same]
    starts = np.flatnonzero(np.r_[True, ~equal])
    least = np.minimum.reduceat(holders[order], starts)
    result = np.empty(len(symbols), holders.dtype)
    result[order] = np.repeat(least, np.diff(np.r_[starts, len(order)]))
    return result if places is None else result[places]
