"""Random draws that depend on a row's key alone.

``rand`` and ``randomSplit`` depend on partitioning and row order, so a retried task could move a
row from training to test. A hash of the key gives the same answer on every cluster and attempt.
"""

from collections.abc import Sequence

from cropweave.functions.common import double

SEED = 42


def uniform(keys: Sequence[str], seed: int = SEED) -> str:
    """A number from 0 up to 1, independent between distinct keys."""
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}, {seed}L), 11) / {double(2**53)})"


def random_split(keys: Sequence[str], test_share: float = 0.2, seed: int = SEED) -> str:
    """'test' with the given chance, otherwise 'train'."""
    return f"if({uniform(keys, seed)} < {double(test_share)}, 'test', 'train')"


def md5_split(key: str, train_percent: int = 75) -> str:
    """'train' or 'test' by the MD5 of the key's text, which any other tool can reproduce."""
    number = f"bigint(conv(substr(md5(string({key})), 1, 8), 16, 10))"
    return f"if(pmod({number}, 100) < {train_percent}, 'train', 'test')"
