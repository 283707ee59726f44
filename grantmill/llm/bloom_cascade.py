"""Exact set membership as a column expression, for keys from a known universe.

The first Bloom filter stores the members, the second the non-members that are false positives of
the first, the third the members that are false positives of the second, and so on until a level
has no false positives. See Larisch et al., "CRLite" (2017).
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.llm.corpus import workspace

_MAX_HASHES = 32


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, in which each key sets ``hashes`` bits."""

    seed: int
    hashes: int
    words: list[int]

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, num_hashes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter on ``num_keys`` ``key`` values with false positive rate ``2**-num_hashes``."""
        bloom = cls(
            seed, num_hashes, [0] * math.ceil(num_keys * num_hashes / math.log(2) / 64)
        )
        bits = keys.select(F.explode(bloom._positions(F.col("key"))).alias("bit"))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int")
        )
        for index, word in (
            bits.groupBy(F.shiftright("bit", 6)).agg(F.bit_or(mask)).collect()
        ):
            bloom.words[index] = word
        return bloom

    def might_contain(self, key: Column) -> Column:
        # One JSON string is much faster to send to the JVM than a literal per word, and is parsed once.
        words = F.from_json(F.lit(json.dumps(self.words)), "array<long>")
        return F.forall(
            self._positions(key),
            lambda bit: F.getbit(
                F.get(words, F.shiftright(bit, 6).cast("int")), bit % 64
            )
            == 1,
        )

    def _positions(self, key: Column) -> Column:
        return F.transform(
            F.lit(list(range(self.hashes))),
            lambda n: F.pmod(
                F.xxhash64(F.lit(self.seed), n, key), F.lit(64 * len(self.words))
            ),
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: list[BloomFilter]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        universe_size: int,
        num_hashes: int = 4,
    ) -> "BloomCascade":
        """Build a cascade that separates ``members`` from the other keys in ``universe``.

        Both inputs must have a single column. The universe is scanned once and never shuffled.
        ``universe_size`` is an approximate count, used to size the first level so that it yields
        about as many false positives as there are members. Later levels set ``num_hashes`` bits per
        key. The cascade takes under eight bytes per member, regardless of the universe size. Null
        keys are ignored and duplicates count once.
        """
        members = members.toDF("key").dropna()
        universe = universe.toDF("key").dropna()
        levels = []
        with workspace(members.sparkSession, "cascade") as scratch:
            included, num_keys = scratch.stage_measured(
                members.distinct(), "level", F.count("*")
            )
            excluded = None
            while num_keys:
                if excluded is None:
                    first_level_hashes = min(
                        max(num_hashes, (universe_size // num_keys).bit_length()),
                        _MAX_HASHES,
                    )
                    level = BloomFilter.of(
                        included, num_keys, first_level_hashes, seed=0
                    )
                    candidates = universe.filter(level.might_contain(F.col("key")))
                    false_positives = candidates.distinct().join(
                        included, "key", "left_anti"
                    )
                else:
                    level = BloomFilter.of(
                        included, num_keys, num_hashes, seed=len(levels)
                    )
                    false_positives = excluded.filter(level.might_contain(F.col("key")))
                levels.append(level)
                excluded = included
                included, num_keys = scratch.stage_measured(
                    false_positives, "level", F.count("*")
                )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test ``key`` for membership. The result is exact within the universe, and false for null."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return key.isNotNull() & is_member
