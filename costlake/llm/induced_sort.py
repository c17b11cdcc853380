"""Suffix array and permuted longest common prefix (PLCP) array construction.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009) and the PLCP array is derived from
irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009). Both are vectorized with NumPy.
"""

import numpy as np

_PENDING_SLOT = -1
_NO_SYMBOL = -1
_MIN_VECTORIZED_SLOTS = 1024


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of an array of small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    suffix_order = buckets.induce(lms_positions)
    if len(lms_positions) < 2:
        return suffix_order
    sorted_lms = suffix_order[is_lms[suffix_order]]
    lms_names = _name_lms_substrings(text, lms_positions, sorted_lms)
    return buckets.induce(lms_positions[_sort_recursively(lms_names)])


def _sort_recursively(lms_names: np.ndarray) -> np.ndarray:
    """Build the suffix array of the LMS substring names.

    A unique name determines the rank of its suffix and ends every comparison that reaches it. The
    recursion therefore needs only the duplicate names and the name that follows each run of them.
    """
    counts = np.bincount(lms_names)
    suffix_order = np.empty(len(lms_names), np.intp)
    suffix_order[(np.cumsum(counts) - 1)[lms_names]] = np.arange(len(lms_names))
    is_duplicate = counts[lms_names] > 1
    positions = np.flatnonzero(is_duplicate | np.roll(is_duplicate, 1))
    reduced_text = np.cumsum(np.bincount(lms_names[positions]) > 0)[
        lms_names[positions]
    ]
    sorted_positions = positions[suffix_array(reduced_text)]
    suffix_order[np.repeat(counts > 1, counts)] = sorted_positions[
        is_duplicate[sorted_positions]
    ]
    return suffix_order


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). The empty suffix is the smallest."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    by_position = np.zeros(len(text), np.int32)
    # The last substring reaches the end of the text; leaving its length at 0 makes it unique.
    by_position[lms_positions[:-1]] = np.diff(lms_positions) + 1
    lengths = by_position[sorted_lms]
    differs = lengths[1:] != lengths[:-1]
    unresolved, offset = np.flatnonzero(~differs), 0
    while len(unresolved):
        mismatch = (
            text[sorted_lms[unresolved] + offset]
            != text[sorted_lms[unresolved + 1] + offset]
        )
        differs[unresolved[mismatch]] = True
        offset += 1
        unresolved = unresolved[~mismatch & (lengths[unresolved] > offset)]
    by_position[sorted_lms] = np.append(0, np.cumsum(differs))
    return by_position[lms_positions]


class _Buckets:
    """Suffix array buckets: one per first symbol, with L-type suffixes before S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        alphabet_size = int(text.max()) + 1
        # NumPy's stable sort uses radix sort for 16-bit keys.
        self._text = text.astype(np.int16 if alphabet_size < 2**15 else np.int32)
        sizes = np.bincount(
            2 * text.astype(np.intp) + is_s_type, minlength=2 * alphabet_size
        )
        self._ends = np.cumsum(sizes)
        self._starts = self._ends - sizes
        self._holds_smaller = np.repeat(np.tile([False, True], alphabet_size), sizes)
        # The symbol preceding each suffix, if that position is L-type (larger) or S-type (smaller).
        self._larger_before = np.roll(np.where(is_s_type, _NO_SYMBOL, self._text), 1)
        self._smaller_before = np.roll(np.where(is_s_type, self._text, _NO_SYMBOL), 1)
        self._larger_before[0] = self._smaller_before[0] = _NO_SYMBOL

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce L-type suffixes from the LMS suffixes left to right, then S-type right to left."""
        size = len(self._text)
        # Suffix 0 induces nothing, so it is a safe placeholder for slots unused in the first scan.
        slots = np.where(self._holds_smaller, 0, _PENDING_SLOT)
        _append(
            slots, self._starts[1::2].copy(), lms_positions, self._text[lms_positions]
        )
        heads = self._starts[::2].copy()
        _append(slots, heads, np.array([size - 1]), self._text[-1:])
        _induce_suffixes(slots, heads, self._larger_before)

        reversed_slots = np.where(self._holds_smaller, _PENDING_SLOT, slots)[
            ::-1
        ].copy()
        _induce_suffixes(reversed_slots, size - self._ends[1::2], self._smaller_before)
        return reversed_slots[::-1]


def _induce_suffixes(
    slots: np.ndarray, cursors: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    """Scan the slots once and, for each suffix i, append suffix i - 1 to its bucket.

    Slots before the first pending slot cannot change, so they are processed as one batch.
    """
    offset, batch_size = 0, _MIN_VECTORIZED_SLOTS
    while offset < len(slots):
        batch = slots[offset : offset + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == _PENDING_SLOT:
            batch = batch[:min_index]
        offset = offset + len(batch)
        batch_size = 2 * len(batch) + _MIN_VECTORIZED_SLOTS
        symbols = preceding_symbols[batch]
        inducing_indices = (symbols != _NO_SYMBOL).nonzero()[0]
        _append(slots, cursors, batch[inducing_indices] - 1, symbols[inducing_indices])


def _append(
    slots: np.ndarray, cursors: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray
) -> None:
    """Append suffixes to their first-symbol buckets in stable order and advance the cursors."""
    if not len(suffixes):
        return
    order = symbols.argsort(kind="stable")
    symbols = symbols[order]
    is_boundary = np.ones(len(symbols) + 1, bool)
    np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    run_starts = boundaries[:-1]
    counts = boundaries[1:] - boundaries[:-1]
    bucket_ids = symbols[run_starts]
    slots[(cursors[bucket_ids] - run_starts).repeat(counts) + np.arange(len(order))] = (
        suffixes[order]
    )
    cursors[bucket_ids] += counts


def permuted_lcp(text: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return each byte position's LCP length with its predecessor in ``suffix_order``.

    Suffixes are compared, eight bytes at a time, only at irreducible positions, where their
    preceding bytes differ. Every other length is one less than the length at the previous position.
    """
    size = len(text)
    predecessors = np.full(size, size)
    predecessors[suffix_order[1:]] = suffix_order[:-1]
    prev_byte = np.append(np.int16(-1), text)
    irreducible = np.flatnonzero(
        (prev_byte[:-1] != prev_byte[predecessors]) | (predecessors == size)
    )

    padded = np.append(text, np.zeros(16, np.uint8))
    uint64_view = np.ndarray(size + 8, "<u8", padded, strides=(1,))
    match_ends = np.zeros(size, np.intp)
    starts = irreducible
    left = irreducible
    right = predecessors[irreducible]
    while len(starts):
        diff_bits = uint64_view[left] ^ uint64_view[right]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(left, right))
        match_ends[starts] = left + step
        unresolved = np.flatnonzero(step == 8)
        starts = starts[unresolved]
        left = left[unresolved] + 8
        right = right[unresolved] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
