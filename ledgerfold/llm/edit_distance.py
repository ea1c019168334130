"""Banded bit-parallel edit distance as a Spark expression.

See Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic
programming" (1999). The distance matrix is split into square tiles, and each update of four bit
vectors computes a full column of a tile. Only a band of columns near the diagonal is computed. The
band starts narrow and doubles, so similar strings take roughly linear time regardless of the bound.

Distances count insertions, deletions and substitutions of code points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfold.functions.arrays import let

#: Tile side length. The sum of two bit vectors of this width still fits in a bigint.
_TILE_BITS = 62
_ALL = (1 << _TILE_BITS) - 1
_TOP = 1 << (_TILE_BITS - 1)

#: Indices of a tile's bit vectors: the +1 and -1 vertical deltas in its last column (Myers' Pv and
#: Mv), then the +1 and -1 horizontal deltas in its last row (Ph and Mh).
_RISING, _FALLING, _GAINING, _LOSING = range(4)


def bounded_edit_distance(a: Column, b: Column, bound: Column) -> Column:
    """Return the edit distance between two strings, or ``bound + 1`` if it exceeds ``bound``."""

    def search_bands(pair: Column) -> Column:
        def try_band(acc: Column, exponent: Column) -> Column:
            limit = F.least(F.pow(2, exponent) * _TILE_BITS, bound).cast("int")
            return F.coalesce(
                acc, let(limit, lambda k: _banded_edit_distance(pair[0], pair[1], k))
            )

        max_exponent = F.ceil(F.log2(F.greatest(bound / _TILE_BITS, F.lit(1))))
        return F.aggregate(
            F.sequence(F.lit(0), max_exponent), F.expr("int(NULL)"), try_band
        )

    trimmed_pair = let(let(F.array(a, b), _strip_common_prefix), _strip_common_prefix)
    return F.coalesce(
        let(let(trimmed_pair, _to_rows_and_columns), search_bands), bound + 1
    )


def _strip_common_prefix(pair: Column) -> Column:
    """Strip the common prefix by binary search and reverse, so a second call strips the suffix."""

    def find_prefix_length(max_len: Column) -> Column:
        def extend(acc: Column, exponent: Column) -> Column:
            length = acc + F.pow(2, exponent).cast("int")
            is_match = (length <= max_len) & (
                F.left(pair[0], length) == F.left(pair[1], length)
            )
            return F.when(is_match, length).otherwise(acc)

        return F.aggregate(
            F.sequence(F.log2(max_len + 1).cast("int"), F.lit(0)), F.lit(0), extend
        )

    return let(
        let(F.least(F.length(pair[0]), F.length(pair[1])), find_prefix_length),
        lambda prefix_len: F.transform(
            pair, lambda s: F.reverse(F.substr(s, prefix_len + 1))
        ),
    )


def _to_rows_and_columns(pair: Column) -> Column:
    """Return both character arrays, shorter first, equally padded to tile-align the shorter one."""
    len_a = F.length(pair[0])
    len_b = F.length(pair[1])
    padding = F.array_repeat(
        F.lit(""), F.pmod(-F.least(len_a, len_b), F.lit(_TILE_BITS))
    )
    ordered = F.when(len_a <= len_b, pair).otherwise(F.reverse(pair))
    return F.transform(
        ordered, lambda s: F.concat(F.array_remove(F.split(s, ""), ""), padding)
    )


def _banded_edit_distance(rows: Column, columns: Column, limit: Column) -> Column:
    """Return the edit distance if it is at most ``limit``, otherwise null.

    After each row of tiles, the state holds those ``tiles``, the index of the ``first`` one, the
    distance at its lower-left ``corner``, and the ``score`` on the diagonal ending in the last
    cell. Distances never decrease along that diagonal, so the remaining rows are skipped once the
    score exceeds the limit.
    """
    offset = F.size(columns) - F.size(rows)
    left_width, right_width = (
        F.shiftright(limit + sign * offset, 1) for sign in (-1, 1)
    )
    boundary = F.lit([_ALL, 0, _ALL, 0]).cast("array<bigint>")

    def make_state(
        tiles: Column, first: Column, corner: Column, score: Column
    ) -> Column:
        schema = "struct<tiles array<array<bigint>>, first int, corner int, score int>"
        return F.struct(tiles, first, corner, score).cast(schema)

    def advance_row(state: Column, row: Column) -> Column:
        begin = F.greatest(row * _TILE_BITS - left_width, F.lit(0))
        end = F.least((row + 1) * _TILE_BITS + right_width, F.size(columns))
        first = (begin / _TILE_BITS).cast("int")
        last = _tile_count(end) - 1
        skipped_delta = F.when(
            first > state["first"],
            _distance_delta(state["tiles"][0], F.lit(_TILE_BITS)),
        ).otherwise(0)
        corner = state["corner"] + skipped_delta + _TILE_BITS

        def compute_tiles(masks: Column) -> Column:
            def add_tile(acc: Column, index: Column) -> Column:
                left_tile = F.element_at(acc, -1)
                upper_tile = F.coalesce(
                    F.get(state["tiles"], index - state["first"]), boundary
                )
                edges = F.concat(F.slice(left_tile, 1, 2), F.slice(upper_tile, 3, 2))
                skip_left = F.greatest(begin - index * _TILE_BITS, F.lit(0))
                skip_right = F.greatest((index + 1) * _TILE_BITS - end, F.lit(0))
                tile = F.aggregate(
                    F.sequence(
                        index * _TILE_BITS + skip_left,
                        (index + 1) * _TILE_BITS - skip_right - 1,
                    ),
                    let(edges, lambda t: _skip_columns(t, skip_left, t)),
                    lambda t, i: _advance_column(t, masks[F.get(columns, i)]),
                    lambda t: _skip_columns(t, skip_right, boundary),
                )
                return F.array_append(acc, tile)

            tiles = F.aggregate(F.sequence(first, last), F.array(boundary), add_tile)
            return F.slice(tiles, 2, last - first + 1)

        def score_tiles(tiles: Column) -> Column:
            diagonal_col = (row + 1 - first) * _TILE_BITS + offset
            deltas = F.transform(
                tiles,
                lambda tile, i: _distance_delta(tile, diagonal_col - i * _TILE_BITS),
            )
            return make_state(
                tiles, first, corner, F.aggregate(deltas, corner, lambda x, y: x + y)
            )

        next_state = let(
            let(
                _build_match_masks(F.slice(rows, row * _TILE_BITS + 1, _TILE_BITS)),
                compute_tiles,
            ),
            score_tiles,
        )
        return F.when(state["score"] > limit, state).otherwise(next_state)

    initial = make_state(F.array(), F.lit(0), F.lit(0), offset)
    tile_rows = F.array_remove(F.sequence(F.lit(-1), _tile_count(F.size(rows)) - 1), -1)
    return F.aggregate(
        tile_rows,
        initial,
        advance_row,
        lambda s: F.when(s["score"] <= limit, s["score"]),
    )


def _build_match_masks(chars: Column) -> Column:
    """Map each distinct character to a bitmask of its positions."""

    def build_map(reversed_chars: Column) -> Column:
        def build_entry(char: Column) -> Column:
            def append_bit(mask: Column, other: Column) -> Column:
                return mask + mask + (other == char).cast("bigint")

            return F.struct(char, F.aggregate(reversed_chars, F.expr("0L"), append_bit))

        return F.map_from_entries(
            F.transform(F.array_distinct(reversed_chars), build_entry)
        )

    return let(F.reverse(chars), build_map)


def _advance_column(tile: Column, match_mask: Column) -> Column:
    """Advance a tile by one column, shifting each horizontal vector right to take a new top bit."""
    pv, mv, row_ph, row_mh = (tile[i] for i in (_RISING, _FALLING, _GAINING, _LOSING))

    def compute_deltas(eq: Column) -> Column:
        eq_with_carry = _bitwise_or(eq, row_mh.bitwiseAND(1))
        xh = _bitwise_or(
            (eq_with_carry.bitwiseAND(pv) + pv).bitwiseXOR(pv), eq_with_carry
        )
        ph = _bitwise_or(mv, _bitwise_nor(xh, pv))
        return F.array(ph, pv.bitwiseAND(xh), _bitwise_or(eq, mv))

    def update_tile(deltas: Column) -> Column:
        ph, mh, xv = deltas[0], deltas[1], deltas[2]
        ph_shifted = _bitwise_or(F.shiftleft(ph, 1), row_ph.bitwiseAND(1))
        mh_shifted = _bitwise_or(F.shiftleft(mh, 1), row_mh.bitwiseAND(1))
        return F.array(
            _bitwise_or(mh_shifted.bitwiseAND(_ALL), _bitwise_nor(xv, ph_shifted)),
            ph_shifted.bitwiseAND(xv),
            _bitwise_or(F.shiftright(row_ph, 1), ph.bitwiseAND(_TOP)),
            _bitwise_or(F.shiftright(row_mh, 1), mh.bitwiseAND(_TOP)),
        )

    return let(let(F.coalesce(match_mask, F.expr("0L")), compute_deltas), update_tile)


def _skip_columns(tile: Column, n_cols: Column, fill: Column) -> Column:
    """Skip ``n_cols`` columns outside the band, taking their horizontal deltas from ``fill``.

    Left of the band, ``fill`` is the row above; right of the band, it is a row of +1 deltas. In
    both cases the distances correspond to a valid edit path, so they are never underestimated.
    """

    def shift_tile(count: Column) -> Column:
        def shift_bits(index: int) -> Column:
            padding = F.call_function(
                "shiftleft", fill[index], _TILE_BITS - count
            ).bitwiseAND(_ALL)
            return _bitwise_or(
                F.call_function("shiftright", tile[index], count), padding
            )

        return F.array(
            tile[_RISING], tile[_FALLING], shift_bits(_GAINING), shift_bits(_LOSING)
        )

    return let(n_cols, shift_tile)


def _distance_delta(tile: Column, n_cols: Column) -> Column:
    """Return the net change in distance over the first ``n_cols`` columns of a tile's last row."""
    count = F.least(F.greatest(n_cols, F.lit(0)), F.lit(_TILE_BITS))
    mask = F.call_function("shiftleft", F.expr("1L"), count) - 1
    increments, decrements = (
        F.bit_count(tile[i].bitwiseAND(mask)) for i in (_GAINING, _LOSING)
    )
    return increments - decrements


def _tile_count(n_cells: Column) -> Column:
    return F.ceil(n_cells / _TILE_BITS).cast("int")


def _bitwise_or(*masks: Column) -> Column:
    return reduce(lambda x, y: x.bitwiseOR(y), masks)


def _bitwise_nor(*masks: Column) -> Column:
    return F.bitwise_not(_bitwise_or(*masks)).bitwiseAND(_ALL)
