"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019), in built-in functions only.

Plain MinHash sees a text as a set of k-mers, and so can't tell it from a rearranged copy. Here each
k-mer is numbered by its occurrence, so that repeats count. Each of several random orders selects
its smallest few, and the hash of these k-mers *in text order* is one entry of the signature. The
share of equal entries falls as the edit distance grows.

The orders are rotations of one ring of hashes. Each is a uniformly random permutation, but one sort
serves them all, so a text of n words takes time n log n. The signature is a column expression: it
needs no shuffle, and leaves the other columns and the rows of a table as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    call_function,
    ceil,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    sequence,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wearcast.functions import sql
from wearcast.functions.columns import SEED
from wearcast.llm.text import SPACES, words

# Thai, kana and the common Han characters are written without spaces; each counts as a word.
_UNSPACED_SCRIPTS = r"\u0e00-\u0e7f\u3040-\u9fff"
WORDS = f"[^{SPACES}{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"
CHARACTERS = "(?s)."

# A hash and a place in the text share one number, which sorts much faster than a struct.
_POSITION_MASK = 2**28 - 1


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _hash_bits(entry: Column) -> Column:
    return entry.bitwiseAND(~_POSITION_MASK)


def _position_bits(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)


def count_below(ascending: Column, bound: Column) -> Column:
    """How many entries of a sorted, non-empty array lie below the bound, by binary search."""

    def advance(count: Column, power: Column) -> Column:
        further = count + call_function("shiftleft", lit(1), power)
        return when(get(ascending, further - 1) < bound, further).otherwise(count)

    powers = sequence(ceil(log2(size(ascending))).cast("int"), lit(0), lit(-1))
    return aggregate(powers, lit(0), advance)


@dataclass(frozen=True)
class OrderMinHash:
    """Signatures of ``n_orders`` entries, each made of ``tuple_size`` k-mers of ``k`` tokens.

    Tokens are the matches of ``token_pattern``, such as ``WORDS`` or ``CHARACTERS``. One edit
    changes up to ``k`` k-mers, so texts of a sentence or so need a smaller ``k``, or characters.
    """

    k: int = 5
    tuple_size: int = 2
    n_orders: int = 64
    token_pattern: str = WORDS
    seed: int = SEED

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.n_orders) < 1:
            raise ValueError("k, tuple_size and n_orders must be positive")

    def kmers(self, text: str | Column) -> Column:
        """The hashes of a text's k-mers. A shorter text, even an empty one, is a single k-mer."""

        def hashed(tokens: Column) -> Column:
            starts = sequence(lit(0), greatest(size(tokens) - self.k, lit(0)))
            return transform(
                starts,
                lambda at: xxhash64(*(get(tokens, at + i) for i in range(self.k))),
            )

        return _evaluate_once(words(text, self.token_pattern), hashed)

    def _ring(self, kmers: Column) -> Column:
        """The places of the k-mers, sorted by the hash of the k-mer and its occurrence number."""

        def rehashed(grouped: Column) -> Column:
            def entry(current: Column, at: Column) -> Column:
                kmer = _hash_bits(current)
                is_repeat = get(grouped, at - 1) >= kmer
                occurrence = when(is_repeat, at - count_below(grouped, kmer)).otherwise(
                    0
                )
                rank = xxhash64(kmer.bitwiseXOR(self.seed), occurrence)
                return _hash_bits(rank).bitwiseOR(_position_bits(current))

            return sort_array(transform(grouped, entry))

        placed = transform(kmers, lambda kmer, at: _hash_bits(kmer).bitwiseOR(at))
        return _evaluate_once(sort_array(placed), rehashed)

    def signature(self, text: str | Column) -> Column:
        """The ``array<int>`` signature of a whole text.

        Texts with equal tokens have equal signatures; null, empty and blank texts share one. A
        text with fewer than ``tuple_size`` k-mers uses all it has. Equal hashes go by text order.
        """
        step = 2**64 // self.n_orders
        origins = expr(sql.array(f"{i * step - 2**63}L" for i in range(self.n_orders)))

        def entries(kmers: Column, ring: Column) -> Column:
            def hashed_tuple(first: Column) -> Column:
                last = first + least(lit(self.tuple_size), size(ring)) - 1
                places = transform(
                    sequence(first, last),
                    lambda at: _position_bits(ring[at % size(ring)]),
                )
                in_text_order = transform(
                    sort_array(places), lambda place: kmers[place]
                )
                return shiftright(xxhash64(in_text_order), 32).cast("int")

            firsts = transform(origins, lambda origin: count_below(ring, origin))
            return transform(firsts, hashed_tuple)

        return _evaluate_once(
            self.kmers(text),
            lambda kmers: _evaluate_once(
                self._ring(kmers), lambda ring: entries(kmers, ring)
            ),
        )


def signature_similarity(one: str | Column, other: str | Column) -> Column:
    """The share of entries, from 0 to 1, on which two signatures agree; null if one is null."""
    agreeing = F.filter(zip_with(one, other, lambda a, b: a == b), lambda equal: equal)
    return array_size(agreeing) / array_size(one)


def to_hex(signature: str | Column) -> Column:
    """A signature as text, with eight lower-case hex digits for each entry."""
    digits = transform(signature, lambda entry: substring(F.hex(entry + 2**33), -8, 8))
    return lower(array_join(digits, ""))
