"""Repeatable sampling and splitting: a row's fate depends on its id and the seed alone."""

from __future__ import annotations

DEFAULT_SEED = 1
TRAIN_PERCENT = 70


def seeded_hash(key: str, seed: int = DEFAULT_SEED) -> str:
    """The hexadecimal MD5 of `<seed>:<key>`, which any other tool can reproduce."""
    return f"md5(concat('{int(seed)}:', CAST({key} AS string)))"


def hash_bucket(key: str, n_buckets: int = 100, seed: int = DEFAULT_SEED) -> str:
    """The first 32 bits of the seeded hash, modulo `n_buckets`."""
    number = f"CAST(conv(left({seeded_hash(key, seed)}, 8), 16, 10) AS bigint)"
    return f"CAST({number} % {int(n_buckets)} AS int)"


def is_train_split(
    key: str, percent: int = TRAIN_PERCENT, seed: int = DEFAULT_SEED
) -> str:
    """Whether `key` falls in the training share."""
    return f"({hash_bucket(key, 100, seed)} < {int(percent)})"
