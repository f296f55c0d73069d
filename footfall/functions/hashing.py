"""Hash functions for salting rows and mapping visitors to bitmap offsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the visitor bitmap, and the multiplier of the polynomial hash that maps a visitor to a bit.
BITMAP_BITS = 2**29
BITMAP_MULTIPLIER = 61

_MAX_DIGITS = len(str(2**63))
_LARGEST_BITMAP = 2**52


def bitmap_offset(
    user_id: Column, bits: int = BITMAP_BITS, multiplier: int = BITMAP_MULTIPLIER
) -> Column:
    """Return a user's bit offset: `h = (h * multiplier + character) mod bits` over the id's decimal string.

    The recurrence is unrolled into a sum of character codes times precomputed powers: the hash of an
    all-zero string of the id's length (signed if negative), plus each digit's contribution. This is
    plain arithmetic in generated code, and cannot overflow for any allowed bitmap size.
    """
    if not 0 < bits <= _LARGEST_BITMAP:
        raise ValueError(f"a bitmap has 1 to {_LARGEST_BITMAP} bits, got {bits}")
    powers = [pow(multiplier, position, bits) for position in range(_MAX_DIGITS + 1)]

    def base_hash(first_char: str) -> Column:
        hashes_by_length = [
            ord(first_char) * power + ord("0") * sum(powers[:position])
            for position, power in enumerate(powers)
        ]
        return F.element_at(
            F.lit(hashes_by_length).cast("array<bigint>"),
            F.length(user_id.cast("string")),
        )

    total = F.when(user_id < 0, base_hash("-")).otherwise(base_hash("0"))
    for position in range(_MAX_DIGITS):
        total += (
            F.abs(F.call_function("div", user_id, F.lit(10**position)) % 10)
            * powers[position]
        )
    return total % bits


def salt(row_id: Column | str, num_buckets: int) -> Column:
    """Return a salt that spreads rows evenly over `num_buckets`. Unlike a random salt, it is stable across task retries."""
    return F.pmod(F.xxhash64(row_id), F.lit(num_buckets)).cast("int").alias("salt")
