"""A Bloom filter stored as a small table, used to rule out keys that are definitely not in a set without a shuffle.

All bits for a key are stored in one 64-bit word (Putze, Sanders and Singler, 2007), so building the filter is an
aggregation by word, and probing it takes one broadcast join and a bitmask check.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.sources.scratch import materialize

# Maximum number of words to broadcast, regardless of the key count.
MAX_WORDS = 1 << 20
# The false positive rate is about 0.5% at four keys per word, and reaches about 50% beyond this total key count.
MAX_KEYS = 40 * MAX_WORDS

_KEYS_PER_WORD = 4
_KEYS_PER_TASK = 500_000
_WORD, _BITS = "_bloom_word", "_bloom_bits"


class BloomFilter:
    """A Bloom filter sized for about ``count`` keys. Key columns must have the same types when building and probing."""

    def __init__(
        self,
        keys_df: DataFrame,
        on: Sequence[str],
        count: int,
        max_words: int = MAX_WORDS,
    ) -> None:
        num_words = min(count // _KEYS_PER_WORD + 1, max_words)
        bits_per_key = min(max(round(44 * num_words / max(count, 1)), 1), 5)
        bit_positions = (
            shiftrightunsigned(F.hash(*on), 6 * i).bitwiseAND(63)
            for i in range(bits_per_key)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        self._word = pmod(xxhash64(*on), lit(num_words))
        self._mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
        words_df = keys_df.groupBy(self._word.alias(_WORD)).agg(
            bit_or(self._mask).alias(_BITS)
        )
        self.words = materialize(words_df.coalesce(1 + count // _KEYS_PER_TASK))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the set and rows whose key is definitely not."""
        probed_df = df.join(broadcast(self.words), self._word == col(_WORD), "left")
        might_contain: Column = col(_BITS).bitwiseAND(self._mask).eqNullSafe(self._mask)
        return probed_df.filter(might_contain).drop(_WORD, _BITS), probed_df.filter(
            ~might_contain
        ).drop(_WORD, _BITS)
