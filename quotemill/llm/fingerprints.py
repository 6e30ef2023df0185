"""Compact fingerprints for estimating the Jaccard similarity of two texts.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017), keeping only the low bits of each value (Li and König, 2010). Everything is a
column expression, so it runs in the JVM and needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from quotemill.functions.binding import let

_PACK_BITS = 32
_PACK_DIGITS = _PACK_BITS // 4
# Column expressions cannot loop until a probe succeeds, so only the first few are unrolled.
_SINGLE_PROBES = 6


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of ``bins`` values of ``bits`` bits each, over shingles of ``width`` words."""

    width: int = 5
    bins: int = 128
    bits: int = 8

    def __post_init__(self):
        if self.width < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "shingles need a word, and values have 1, 2, 4, 8 or 16 bits"
            )
        if self.bins < _PACK_BITS or self.bins.bit_count() != 1:
            raise ValueError(
                f"the number of bins must be a power of two from {_PACK_BITS} up"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of a whole text as a hex string.

        Text is lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
        forms a single shingle, so null, empty and blank texts all have the same fingerprint.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
        hashes = let(words, self._sorted_shingle_hashes)
        minima = let(hashes, self._least_of_each_bin)
        return let(let(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        The estimate is corrected for random collisions, which have probability ``1 / 2 ** bits``.
        """
        low_bit_mask = sum(1 << offset for offset in range(0, _PACK_BITS, self.bits))

        def count_mismatches(diff: Column) -> Column:
            folded = diff
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(shiftright(diff, shift))
            return bit_count(folded.bitwiseAND(low_bit_mask))

        def compute_match_ratio(pair: Column) -> Column:
            diffs = transform(
                self._packs(),
                lambda i: _unpack_fingerprint(pair[0], i).bitwiseXOR(
                    _unpack_fingerprint(pair[1], i)
                ),
            )
            n_mismatches = aggregate(
                diffs, lit(0), lambda acc, x: acc + count_mismatches(x)
            )
            return 1 - n_mismatches / self.bins

        collision_prob = 0.5**self.bits
        corrected = (let(array(left, right), compute_match_ratio) - collision_prob) / (
            1 - collision_prob
        )
        return let(corrected, lambda value: when(value < 0, 0.0).otherwise(value))

    def _sorted_shingle_hashes(self, words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - self.width, lit(0)))
        hashes = transform(
            starts, lambda i: xxhash64(F.slice(words, i + 1, self.width))
        )
        return sort_array(hashes)

    def _bin(self, hash_value: Column) -> Column:
        """Return the zero-based bin index from the high bits, so hash order is also bin order."""
        return (
            shiftright(hash_value, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _least_of_each_bin(self, hashes: Column) -> Column:
        def is_first_in_bin(hash_value: Column, index: Column) -> Column:
            diff = hash_value.bitwiseXOR(get(hashes, index - 1))
            return ~shiftright(diff, 65 - self.bins.bit_length()).eqNullSafe(0)

        return F.filter(hashes, is_first_in_bin)

    def _densified(self, minima: Column) -> Column:
        """Return one hash per bin, filling each empty bin from the first non-empty bin it probes.

        Each bin has its own pseudorandom probe sequence, which is the same for all texts. After a
        few independent probes, it falls back to scanning all bins in hash order.
        """

        def pad_with_nulls(hash_value: Column, index: Column) -> Column:
            previous_bin = coalesce(self._bin(get(minima, index - 1)), lit(-1))
            padding = array_repeat(
                lit(None).cast("bigint"), self._bin(hash_value) - previous_bin - 1
            )
            return concat(padding, array(hash_value))

        def fill_bin(slots: Column, bin_index: Column) -> Column:
            probes = (
                pmod(F.hash(bin_index, lit(n)), self.bins)
                for n in range(_SINGLE_PROBES)
            )
            probe_ranks = transform(
                minima, lambda hash_value: self._turn(bin_index, self._bin(hash_value))
            )
            fallback_bin = array_min(probe_ranks).bitwiseAND(self.bins - 1).cast("int")
            return coalesce(
                *(get(slots, probe) for probe in (bin_index, *probes, fallback_bin))
            )

        bin_indices = sequence(lit(0), lit(self.bins - 1))
        return let(
            flatten(transform(minima, pad_with_nulls)),
            lambda slots: transform(
                bin_indices, lambda bin_index: fill_bin(slots, bin_index)
            ),
        )

    def _turn(self, bin_index: Column, probed_bin: Column) -> Column:
        """Return a pseudorandom probe rank for ``bin_index``, with ``probed_bin`` in the low bits."""
        return (
            xxhash64(bin_index, probed_bin).bitwiseAND(-self.bins).bitwiseOR(probed_bin)
        )

    def _packed(self, hashes: Column) -> Column:
        # Rehash with the bin index so that bins filled from the same source collide independently.
        value_mask = (1 << self.bits) - 1
        values_per_pack = _PACK_BITS // self.bits

        def pack(pack_index: Column) -> Column:
            packed = lit(0)
            for bin_index in (
                pack_index * values_per_pack + offset
                for offset in range(values_per_pack)
            ):
                value = xxhash64(get(hashes, bin_index), bin_index).bitwiseAND(
                    value_mask
                )
                packed = shiftleft(packed, self.bits).bitwiseOR(value)
            return lpad(F.hex(packed), _PACK_DIGITS, "0")

        return lower(array_join(transform(self._packs(), pack), ""))

    def _packs(self) -> Column:
        return sequence(lit(0), lit(self.bins * self.bits // _PACK_BITS - 1))


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row; ids may be null or duplicated."""
    return docs.select("doc_id", minhash.fingerprint(col("text")).alias("fingerprint"))


def _unpack_fingerprint(fingerprint: Column, pack_index: Column) -> Column:
    digits = substring(fingerprint, pack_index * _PACK_DIGITS + 1, _PACK_DIGITS)
    return conv(digits, 16, 10).cast("bigint")
