"""A bounded memory of computed values for the words of texts."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Values by key, computed when first asked for.

    When ``limit`` keys are held, they become the older half of the memory and a new half
    begins; keys that are asked for again move on to it, so frequent ones always stay.
    """

    def __init__(self, compute: Callable[[str], bytes], limit: int = 400_000, longest_key: int = 40):
        super().__init__()
        self.compute, self.limit, self.longest_key, self.older = compute, limit, longest_key, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value
