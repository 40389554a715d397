"""Reading of embedding columns inside tasks."""

from __future__ import annotations


def usable(column):
    """Rows of an Arrow list column that hold a vector of finite numbers, and their values.

    Returns the row places and one array of doubles each: null and empty lists and lists with a
    null, infinite or undefined component are left out.
    """
    import numpy as np

    values = column.values if hasattr(column, "values") else column.flatten()
    numbers = values.to_numpy(zero_copy_only=False).astype(np.float64)
    starts = column.offsets.to_numpy()
    good = np.concatenate([[0], np.cumsum(np.isfinite(numbers))])
    size = np.diff(starts)
    full = (good[starts[1:]] - good[starts[:-1]] == size) & (size > 0)
    rows = np.nonzero(full & column.is_valid().to_numpy(zero_copy_only=False))[0]
    return rows, [numbers[starts[r] : starts[r + 1]] for r in rows]
