"""Row hashes for comparing rows without shuffling their full contents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

DIGESTS = ("digest_1", "digest_2")


def row_digests(columns: Sequence[str]) -> dict[str, Column]:
    """Build the ``DIGESTS`` columns: two independent 64-bit hashes of the given columns."""
    # xxhash64 skips nulls, so without the null flags (x, null) and (null, x) would collide.
    hash_args = ", ".join(f"isnull({name}), {name}" for name in columns)
    return {
        name: expr(f"xxhash64({seed}, {hash_args})")
        for seed, name in enumerate(DIGESTS)
    }
