"""32-bit MurmurHash3 of strings over UTF-16 code units, as a JVM column expression.

``string_hash(s)`` walks the string's UTF-16 code units two at a time; each pair forms the
32-bit block ``65536 * first + second``.  An odd last unit is mixed in as the tail and the unit
count is the final length.  The seed is 0xF7CA7FD2.  The result is read as a signed int.
These are the string ids used for hashed labels and, masked to 31 bits, for hashed
feature indices.

Everything is built from Spark SQL built-ins (``encode``, ``hex``, ``conv`` and higher-order
array functions) so the hash runs inside the JVM next to the scan.  Unsigned 32-bit values are
held in ``bigint``; products are split into 16-bit halves so that no intermediate exceeds 2^48
and ANSI overflow checks never fire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash3 x86-32 constants: block multipliers c1 and c2, the mixing addend, the two
# finalisation multipliers, and the seed used for strings.
C1 = 0xCC9E2D51
C2 = 0x1B873593
MIX_ADD = 0xE6546B64
FMIX1 = 0x85EBCA6B
FMIX2 = 0xC2B2AE35
STRING_SEED = 0xF7CA7FD2

MASK32 = 0xFFFFFFFF
MASK31 = 0x7FFFFFFF


def _lit(v: int) -> Column:
    return F.lit(v).cast("bigint")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``)."""
    return F.transform(F.array(value), body).getItem(0)


def _mul(x: Column, c: int) -> Column:
    """(x * c) mod 2^32 for 0 <= x < 2^32, without 64-bit overflow."""
    lo, hi = c & 0xFFFF, c >> 16
    return ((x * _lit(lo)) + (((x * _lit(hi)).bitwiseAND(_lit(0xFFFF))) * _lit(0x10000))).bitwiseAND(_lit(MASK32))


def _rotl(x: Column, r: int) -> Column:
    return F.shiftleft(x.bitwiseAND(_lit((1 << (32 - r)) - 1)), r).bitwiseOR(F.shiftright(x, 32 - r))


def _scramble(k: Column) -> Column:
    """Block scramble, written out in place: repeating a few integer operations is cheaper than
    binding intermediate values through one-element arrays."""
    return _mul(_rotl(_mul(k, C1), 15), C2)


def _fmix(h: Column) -> Column:
    return _let(h, lambda h0: _fmix_bound(h0))


def _fmix_bound(h: Column) -> Column:
    return _let(
        h.bitwiseXOR(F.shiftright(h, 16)),
        lambda a: _let(
            _mul(a, FMIX1),
            lambda b: _let(
                b.bitwiseXOR(F.shiftright(b, 13)),
                lambda c: _let(_mul(c, FMIX2), lambda d: d.bitwiseXOR(F.shiftright(d, 16))),
            ),
        ),
    )


def _mix_step(h: Column, k: Column) -> Column:
    x = h.bitwiseXOR(k)
    return (_rotl(x, 13) * _lit(5) + _lit(MIX_ADD)).bitwiseAND(_lit(MASK32))


def _unsigned_hash(s: Column) -> Column:
    def with_hex(hx: Column) -> Column:
        units = (F.length(hx) / 4).cast("int")
        pairs = (units / 2).cast("int")
        block_index = F.filter(F.sequence(F.lit(0), pairs), lambda i: i < pairs)
        blocks = F.transform(block_index, lambda i: F.conv(hx.substr(i * 8 + 1, F.lit(8)), 16, 10).cast("bigint"))
        body = F.aggregate(F.transform(blocks, _scramble), _lit(STRING_SEED), _mix_step)
        tail = F.conv(hx.substr((units - 1) * 4 + 1, F.lit(4)), 16, 10).cast("bigint")
        return _let(
            body,
            lambda b: _fmix(F.when(units % 2 == 1, b.bitwiseXOR(_scramble(tail))).otherwise(b).bitwiseXOR(units.cast("bigint"))),
        )

    return _let(F.hex(F.encode(s, "UTF-16BE")), with_hex)


def string_hash(s: Column | str) -> Column:
    """Signed 32-bit MurmurHash3 of a string over its UTF-16 code units (null for null)."""
    s = F.col(s) if isinstance(s, str) else s
    return _let(_unsigned_hash(s), lambda h: F.when(h >= _lit(1 << 31), h - _lit(1 << 32)).otherwise(h).cast("int"))


def feature_index(s: Column | str) -> Column:
    """Non-negative hashed feature index: ``string_hash(s) AND 2147483647`` (null for null)."""
    s = F.col(s) if isinstance(s, str) else s
    return _unsigned_hash(s).bitwiseAND(_lit(MASK31)).cast("int")


def hashed_indices(tokens: Column | str) -> Column:
    """Sorted distinct feature indices of the non-null tokens: a binary sparse vector's support.

    Repeated tokens and colliding names collapse into one index, as every weight is 1.0.
    """
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    present = F.filter(tokens, lambda t: t.isNotNull())
    return F.array_sort(F.array_distinct(F.transform(present, feature_index)))
