"""Slot definitions for feature vectors.

A fitted encoder describes its output as a *layout*, a list of slot definitions. ``encoding.vectors`` turns a
layout into Spark ML vectors, and ``encoding.matrices`` into NumPy matrices for networks running on executors.
Categories are compared as strings, and None represents null.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class NumericSlot(NamedTuple):
    """A single slot holding the value of a SQL expression derived from ``column``. Null becomes NaN."""

    name: str
    sql: str
    column: str | None = None

    @property
    def names(self) -> tuple[str]:
        return (self.name,)


class EncodedSlots(NamedTuple):
    """Slots holding the encoded values of the category in ``column``.

    ``codes`` has one column per name and one row per category, plus a final row for unknown values. If ``fold``
    is set, there is a single name, ``codes`` has one column per fold, and the ``fold`` input column selects one.
    """

    names: Sequence[str]
    column: str
    categories: Sequence[str | None]
    codes: np.ndarray
    fold: str | None = None


class OneHotSlots(NamedTuple):
    """One-hot slots, one per category. The active slot is set to 1, or to its value in ``heights``.

    An extra entry in ``names`` adds a catch-all slot for unknown values.
    """

    names: Sequence[str]
    column: str
    categories: Sequence[str | None]
    heights: Sequence[float] | float = 1.0

    def as_codes(self) -> EncodedSlots:
        """Convert to equivalent ``EncodedSlots`` with a diagonal code matrix."""
        codes = np.eye(len(self.categories) + 1, len(self.names)) * self.heights
        return EncodedSlots(self.names, self.column, self.categories, codes)


Slots = NumericSlot | EncodedSlots | OneHotSlots


def get_feature_names(layout: Sequence[Slots]) -> list[str]:
    return [name for slots in layout for name in slots.names]
