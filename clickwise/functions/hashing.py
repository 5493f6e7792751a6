"""Deterministic sampling based on a seeded hash of the row key.

Unlike ``rand()``, the hash is stable across task retries and repartitioning,
and duplicate rows always get the same value.
"""

import hashlib

from clickwise.functions.sql import literal, quoted

SAMPLE_HASH_BITS = 62


def random_draw(key_col: str, seed: int, salt: str) -> str:
    """Build SQL for a uniform hash in ``[0, 2 ** SAMPLE_HASH_BITS)``. Different salts give independent values."""
    return f"shiftrightunsigned(xxhash64({literal(f'{salt}:{seed}')}, {quoted(key_col)}), {64 - SAMPLE_HASH_BITS})"


def sample_hash_threshold(fraction: float) -> int:
    """Return the exclusive upper bound on hash values that samples ``fraction`` of the rows."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, not {fraction}")
    return int(fraction * 2**SAMPLE_HASH_BITS)


def digest(*settings: object) -> str:
    """Return a short hash of ``settings`` that is stable across processes."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:20]
