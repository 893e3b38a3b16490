"""Sparse matrices as rows of column numbers and values (CSR), and their product row by row."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Sparse(NamedTuple):
    """Row r holds ``values[starts[r]:starts[r + 1]]`` in the ``columns`` of the same places."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def incidence(lengths: np.ndarray) -> Sparse:
    """Which places each row covers if the rows lie end to end and row r is ``lengths[r]`` long."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return Sparse(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64), int(starts[-1]))


def membership(groups: np.ndarray, width: int) -> Sparse:
    """Rows that each have a one in the column of their group."""
    return Sparse(np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int64), width)


def transposed(m: Sparse) -> Sparse:
    order = np.argsort(m.columns, kind="stable")
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    return Sparse(np.searchsorted(m.columns[order], np.arange(m.width + 1)), rows[order], m.values[order], len(m.starts) - 1)


def product(a: Sparse, b: Sparse, most: int = 4_000_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries of ``a @ b`` as (rows, columns, values), in order.

    Gustavson's way: a row of the product is the sum of the rows of ``b`` that the row of ``a`` names, each
    times its value.  Rows are taken together until they need ``most`` multiplications, which bounds the
    memory.
    """
    size = np.diff(b.starts)[a.columns]
    work = np.concatenate([[0], np.cumsum(size)])[a.starts]
    first, n = 0, len(a.starts) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(work, work[first] + most, "right")) - 1)
        part = slice(a.starts[first], a.starts[last])
        row = np.repeat(np.arange(first, last), np.diff(a.starts[first : last + 1]))
        some, upto = size[part], np.cumsum(size[part])
        at = np.repeat(b.starts[a.columns[part]] - upto + some, some) + np.arange(work[last] - work[first])
        key = np.repeat(row, some) * b.width + b.columns[at]
        value = np.repeat(a.values[part], some) * b.values[at]
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.flatnonzero(np.diff(key, prepend=-1))
        if len(new):
            yield key[new] // b.width, key[new] % b.width, np.add.reduceat(value[order], new)
        first = last
