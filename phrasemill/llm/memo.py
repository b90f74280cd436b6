"""A bounded memory of computed values for workers that see the same keys again and again."""

from __future__ import annotations

from collections.abc import Callable

LONG_KEY = 100


class Memo(dict):
    """Computes a missing key's value and remembers it.

    `trim` drops what was not used since the trim before, once more than
    `limit` keys are held, so frequent keys stay and at most two times `limit`
    are kept. Keys of 100 characters or more are computed each time.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if not hasattr(key, "__len__") or len(key) < LONG_KEY:
            self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()
