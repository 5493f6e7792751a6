"""Build NumPy feature matrices for neural networks running on executors.

Rows are passed to Python as a few raw columns rather than as wide vectors. They are then *packed* into
one number per layout entry, which is also the cached format, and *expanded* one batch at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickwise.encoding.slots import EncodedSlots, OneHotSlots, NumericSlot, Slots
from clickwise.functions.sql import as_text, quoted
from clickwise.operators.counts import get_column_types
from clickwise.schema import INTEGER_TYPES

# Small enough for a feature matrix and its network activations to fit in the CPU cache.
SLICE_ROWS = 1024

# Expands a packed array of shape (layout entries, rows) into a matrix of shape (rows, features).
# The optional second argument is a centring vector to subtract from every row.
Expander = Callable[..., np.ndarray]


def get_raw_input_exprs(df: DataFrame, layout: Sequence[Slots]) -> list[str]:
    """Return the SQL expressions over ``df`` that produce the inputs for a ``MatrixReader`` with this layout."""
    column_types = get_column_types(
        df, [slots.column for slots in layout if not isinstance(slots, NumericSlot)]
    )

    def build_input_expr(slots: Slots) -> str:
        if isinstance(slots, NumericSlot):
            return f"DOUBLE({slots.sql})"
        return (
            quoted(slots.column)
            if column_types[slots.column] in INTEGER_TYPES
            else as_text(slots.column)
        )

    return [*map(build_input_expr, layout), *map(quoted, _get_fold_columns(layout))]


def _get_fold_columns(layout: Sequence[Slots]) -> list[str]:
    return sorted(
        {
            slots.fold
            for slots in layout
            if isinstance(slots, EncodedSlots) and slots.fold
        }
    )


def row_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + SLICE_ROWS) for start in range(0, num_rows, SLICE_ROWS)
    ]


class MatrixReader:
    """Converts a batch of ``get_raw_input_exprs`` columns into a matrix of shape (rows, features)."""

    def __init__(self, layout: Sequence[Slots]):
        self._layout = [
            slots.as_codes() if isinstance(slots, OneHotSlots) else slots
            for slots in layout
        ]
        self._fold_places = {
            name: len(layout) + idx
            for idx, name in enumerate(_get_fold_columns(layout))
        }
        self._categories = {
            idx: pa.array(slots.categories, pa.string())
            for idx, slots in enumerate(self._layout)
            if isinstance(slots, EncodedSlots)
        }

    def __call__(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        return self.expander(np.float64)(self.pack(inputs))

    def in_slices(self, inputs: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Iterate over the feature matrix in chunks of ``SLICE_ROWS`` rows."""
        expand = self.expander(np.float64)
        packed = self.pack(inputs)
        return (
            expand(packed[:, row_slice]) for row_slice in row_slices(packed.shape[1])
        )

    def pack(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        """Pack each layout entry into one number per row: the value for a single slot, else an index into its codes."""
        return np.array(
            [self._pack_entry(idx, inputs) for idx in range(len(self._layout))],
            np.float64,
        )

    def expander(self, dtype: type) -> Expander:
        """Return a callable that expands packed rows without needing the large category lists."""
        return _PackedRowExpander(self._layout, dtype)

    def _pack_entry(self, idx: int, inputs: Sequence[pa.Array]) -> np.ndarray:
        if idx not in self._categories:
            return inputs[idx].to_numpy(zero_copy_only=False)
        slots = self._layout[idx]
        category_indices = _get_category_indices(inputs[idx], self._categories[idx])
        if len(slots.names) != 1:
            return category_indices
        return slots.codes[
            category_indices,
            inputs[self._fold_places[slots.fold]].to_numpy() if slots.fold else 0,
        ]


def _get_category_indices(values: pa.Array, categories: pa.Array) -> np.ndarray:
    """Return each value's index in ``categories``, or ``len(categories)`` for unknown values."""
    encoded = values.dictionary_encode(null_encoding="encode")
    category_indices = pc.index_in(
        encoded.dictionary.cast(pa.string()), value_set=categories
    )
    return (
        category_indices.fill_null(len(categories))
        .to_numpy()
        .take(encoded.indices.to_numpy())
    )


class _PackedRowExpander:
    """Expands packed rows directly into the output matrix. For one-hot groups, only the active slot is updated."""

    def __init__(self, layout: Sequence[NumericSlot | EncodedSlots], dtype: type):
        slot_offsets = [0, *accumulate(len(slots.names) for slots in layout)]
        self._width, self._dtype = slot_offsets[-1], dtype
        self._stretches = []
        self._tables = []
        self._sparse = []
        category_offsets = []
        active_slots = []
        active_values = []
        for is_single_slot, group in groupby(
            range(len(layout)), lambda idx: len(layout[idx].names) == 1
        ):
            entry_indices = list(group)
            if is_single_slot:
                start = entry_indices[0]
                stop = entry_indices[-1] + 1
                self._stretches.append(
                    (slice(start, stop), slice(slot_offsets[start], slot_offsets[stop]))
                )
                continue
            for idx in entry_indices:
                codes = layout[idx].codes.astype(dtype)
                if np.count_nonzero(codes, axis=1).max() == 1:
                    self._sparse.append(idx)
                    category_offsets.append(len(active_slots))
                    active_slots.extend(slot_offsets[idx] + (codes != 0).argmax(axis=1))
                    active_values.extend(codes.sum(axis=1))
                else:
                    self._tables.append(
                        (idx, slice(slot_offsets[idx], slot_offsets[idx + 1]), codes)
                    )
        self._firsts = np.array(category_offsets, np.intp)
        self._places = np.array(active_slots, np.intp)
        self._heights = np.array(active_values, dtype)

    def __call__(
        self, packed: np.ndarray, centre: np.ndarray | None = None
    ) -> np.ndarray:
        matrix = np.empty((packed.shape[1], self._width), self._dtype)
        centre = np.zeros(self._width, self._dtype) if centre is None else centre
        if self._sparse:
            matrix[:] = 0 - centre
            category_indices = (
                packed[self._sparse].astype(np.intp) + self._firsts[:, None]
            )
            flat_indices = self._places.take(category_indices) + np.arange(
                0, matrix.size, self._width
            )
            matrix.ravel()[flat_indices] = (self._heights - centre[self._places]).take(
                category_indices
            )
        for entry_slice, slot_slice in self._stretches:
            np.subtract(
                packed[entry_slice].T, centre[slot_slice], out=matrix[:, slot_slice]
            )
        for idx, slot_slice, codes in self._tables:
            matrix[:, slot_slice] = (
                codes.take(packed[idx].astype(np.intp), axis=0) - centre[slot_slice]
            )
        return matrix
