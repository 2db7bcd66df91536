"""Find word pairs at edit distance 1 in a sorted word list.

Each query scans the list with a stack of edit-distance matrix rows, one per character of the current word. Rows for
the prefix shared with the next word are reused. At a maximum distance of 1, only a band of three cells per row is
needed, and once all three exceed 1, every word with that prefix is skipped. Each step is vectorized across queries.
"""

import numpy as np

_DISTANCE_CAP = np.uint8(2)


def _build_skip_table(prefix_lens: np.ndarray, n_depths: int) -> np.ndarray:
    """Return, per word and depth, the index of the next word that differs in the first ``depth + 1`` characters."""
    boundaries = np.where(
        prefix_lens[1:, None] <= np.arange(n_depths),
        np.arange(1, len(prefix_lens))[:, None],
        len(prefix_lens),
    )
    return np.minimum.accumulate(boundaries[::-1], axis=0)[::-1]


def find_one_edit_pairs(
    chars: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the query and word indices of same-list pairs at edit distance 1, and the number of matrix rows computed.

    ``chars`` has one row of positive character codes per word. Queries are the words one character shorter than a row,
    padded with a trailing 0. List ``i`` spans ``offsets[i]`` to ``offsets[i + 1]`` and must be sorted and deduplicated.
    """
    width = chars.shape[1] - 1
    lengths = width + (chars[:, -1] != 0)
    prefix_lens = np.r_[0, (chars[1:] != chars[:-1]).argmax(axis=1), 0]
    prefix_lens[offsets] = 0
    skip_table = _build_skip_table(prefix_lens, width + 1)
    padded = np.pad(chars, ((0, 0), (1, 1)))

    # The row at each depth holds the distances to the query prefixes of length depth - 1, depth and depth + 1.
    lower_diag, main_diag, upper_diag = np.empty((3, len(chars), width + 2), np.uint8)
    lower_diag[:, 0], main_diag[:, 0], upper_diag[:, 0] = _DISTANCE_CAP, 0, 1
    query = np.flatnonzero(lengths == width)
    next_list = np.searchsorted(offsets, query, side="right")
    word, end, depth = offsets[next_list - 1], offsets[next_list], np.zeros_like(query)
    pairs = [np.empty((2, 0), np.int64)]
    rows_computed = 0
    while len(query):
        char, prev_row = chars[word, depth], [
            diag[query, depth] for diag in (lower_diag, main_diag, upper_diag)
        ]
        left, middle, right = (
            prev_row[cell] + (padded[query, depth + cell] != char) for cell in range(3)
        )
        depth, rows_computed = depth + 1, rows_computed + len(query)
        left = np.minimum(np.minimum(left, prev_row[1] + 1), _DISTANCE_CAP)
        middle = np.where(
            depth > width,
            _DISTANCE_CAP,
            np.minimum(middle, np.minimum(prev_row[2], left) + 1),
        )
        right = np.where(depth >= width, _DISTANCE_CAP, np.minimum(right, middle + 1))
        lower_diag[query, depth], main_diag[query, depth], upper_diag[query, depth] = (
            left,
            middle,
            right,
        )

        is_word_end = depth == lengths[word]
        is_pruned = np.minimum(np.minimum(left, middle), right) > 1
        is_match = is_word_end & (np.where(depth == width, middle, left) == 1)
        pairs.append(np.stack([query[is_match], word[is_match]]))
        word = np.where(is_pruned, skip_table[word, depth - 1], word + is_word_end)
        depth = np.where(is_pruned | is_word_end, prefix_lens[word], depth)
        if not (is_active := word < end).all():
            query, word, end, depth = (
                query[is_active],
                word[is_active],
                end[is_active],
                depth[is_active],
            )
    return *np.concatenate(pairs, axis=1), rows_computed
