"""Compute the Hilbert curve index of a grid cell as a column expression.

Uses a state machine with one transition per bit (Hamilton, Compact Hilbert Indices, 2006). A state encodes the
corner at which the curve enters the current cube and the axis along which it exits.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    from_json,
    get,
    getbit,
    lit,
    transform,
)

MAX_DIMENSIONS = 6


def _build_state_table(dimensions: int) -> list[int]:
    """Map each (state, corner) pair to an integer that packs the corner's rank on the curve and the next state."""
    n_corners = 1 << dimensions
    gray_codes = [rank ^ rank >> 1 for rank in range(n_corners)]

    def rotate_left(bits: int, shift: int) -> int:
        return (bits << shift | bits >> (dimensions - shift)) % n_corners

    def count_trailing_ones(bits: int) -> int:
        return (bits ^ bits + 1).bit_length() - 1

    table = [0] * (dimensions * n_corners * n_corners)
    for state in range(dimensions * n_corners):
        axis, entry = divmod(state, n_corners)
        for rank in range(n_corners):
            next_entry = entry ^ rotate_left(
                gray_codes[(rank - 1) // 2 * 2] if rank else 0, axis + 1
            )
            next_axis = (
                axis + 1 + (count_trailing_ones((rank - 1) | 1) if rank else 0)
            ) % dimensions
            corner = rotate_left(gray_codes[rank], axis + 1) ^ entry
            table[state * n_corners + corner] = (
                rank * dimensions + next_axis
            ) * n_corners + next_entry
    return table


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a cell whose coordinates range from 0 to ``2 ** bits - 1``."""
    dimensions = len(coordinates)
    if not 1 <= dimensions <= MAX_DIMENSIONS or not 1 <= dimensions * bits <= 54:
        raise ValueError(
            f"A curve has 1 to {MAX_DIMENSIONS} dimensions and at most 54 bits over all of them."
        )
    n_corners = 1 << dimensions
    n_states = dimensions << dimensions
    state_table = from_json(lit(str(_build_state_table(dimensions))), "array<long>")

    def encode_cell(cell: Column) -> Column:
        def apply_transition(acc: Column, bit: Column) -> Column:
            state = acc % n_states
            corner = sum(
                getbit(cell[axis], bit).cast("int") * (1 << axis)
                for axis in range(dimensions)
            )
            return (acc - state) * n_corners + get(
                state_table, (state * n_corners + corner).cast("int")
            )

        index_and_state = aggregate(
            lit(list(reversed(range(bits)))), lit(0).cast("long"), apply_transition
        )
        return call_function("div", index_and_state, lit(n_states))

    # Binding the cell to a lambda variable evaluates its coordinates once instead of once per bit.
    return transform(array(array(*coordinates)), encode_cell)[0]
