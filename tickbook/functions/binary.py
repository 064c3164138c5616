"""Little-endian integers and keys read from account bytes, JVM-side.

Each reader is written as Spark SQL text over a binary expression ``src``
and a 0-based byte offset, so a whole account layout becomes one
``selectExpr`` call (plan construction stays cheap however many fields a
layout has). Slicing binary is O(1), so each field hexes only its own
bytes; the hex digits are put in big-endian order and read with ``conv``
(up to 64 bits) or with the JVM's arbitrary-precision integer parser
(128 bits, through ``reflect``), since 128-bit values do not fit Spark's
decimal(38,0). Column-returning wrappers exist for use in DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO64 = str(2**64)


def sql_slice(src: str, off: int, n: int) -> str:
    return f"substr({src}, {off + 1}, {n})"


def sql_hex(src: str, off: int, n: int) -> str:
    return f"hex({sql_slice(src, off, n)})"


def sql_le_hex(src: str, off: int, n: int) -> str:
    """Big-endian hex digits of the ``n``-byte little-endian integer at ``off``."""
    h = sql_hex(src, off, n)
    return "concat(" + ", ".join(f"substr({h}, {2 * k + 1}, 2)" for k in range(n - 1, -1, -1)) + ")"


def sql_unsigned(src: str, off: int, n: int) -> str:
    return f"cast(conv({sql_le_hex(src, off, n)}, 16, 10) as bigint)"


def sql_u8(src: str, off: int) -> str:
    return f"cast({sql_unsigned(src, off, 1)} as int)"


def sql_u16(src: str, off: int) -> str:
    return f"cast({sql_unsigned(src, off, 2)} as int)"


def sql_i32(src: str, off: int) -> str:
    v = sql_unsigned(src, off, 4)
    return f"cast(if({v} >= 2147483648, {v} - 4294967296, {v}) as int)"


def sql_flag(src: str, off: int) -> str:
    return f"({sql_hex(src, off, 1)} != '00')"


def sql_u64_text(src: str, off: int) -> str:
    return f"conv({sql_le_hex(src, off, 8)}, 16, 10)"


def sql_u64_long(src: str, off: int) -> str:
    return f"cast({sql_u64_text(src, off)} as bigint)"


def sql_big_hex_text(hex_digits: str) -> str:
    return f"reflect('scala.math.BigInt', 'apply', {hex_digits}, 16)"


def sql_u128_text(src: str, off: int) -> str:
    return sql_big_hex_text(sql_le_hex(src, off, 16))


def _sql_negate64(word_hex: str) -> str:
    """Hex of 2^64 - x for a nonzero 64-bit word x."""
    v = f"cast(conv({word_hex}, 16, 10) as decimal(20,0))"
    return f"lpad(conv(cast(cast({_TWO64}BD - {v} as decimal(20,0)) as string), 10, 16), 16, '0')"


def sql_i128_text(src: str, off: int) -> str:
    """Signed (two's complement) 128-bit integer as exact decimal text.

    For a negative value u - 2^128 the magnitude 2^128 - u is formed on the
    64-bit halves: (2^64 - hi, 0) when the low half is zero, otherwise
    (not hi, 2^64 - lo).
    """
    big = sql_le_hex(src, off, 16)
    hi = f"substr({big}, 1, 16)"
    lo = f"substr({big}, 17, 16)"
    flipped_hi = f"translate({hi}, '0123456789ABCDEF', 'FEDCBA9876543210')"
    mag = f"if({lo} = '0000000000000000', concat({_sql_negate64(hi)}, {lo}), concat({flipped_hi}, {_sql_negate64(lo)}))"
    return f"if(substr({hi}, 1, 1) > '7', concat('-', {sql_big_hex_text(mag)}), {sql_big_hex_text(big)})"


def sql_key_hex(src: str, off: int) -> str:
    return sql_hex(src, off, 32)


def _col(sql: str) -> Column:
    return F.expr(sql)


def _src(src) -> str:
    if isinstance(src, str):
        return src
    raise TypeError("pass the binary column by name")


def u8(src: str, off: int) -> Column:
    return _col(sql_u8(_src(src), off))


def u16(src: str, off: int) -> Column:
    return _col(sql_u16(_src(src), off))


def i32(src: str, off: int) -> Column:
    return _col(sql_i32(_src(src), off))


def flag(src: str, off: int) -> Column:
    return _col(sql_flag(_src(src), off))


def u64_text(src: str, off: int) -> Column:
    return _col(sql_u64_text(_src(src), off))


def u64_long(src: str, off: int) -> Column:
    return _col(sql_u64_long(_src(src), off))


def u128_text(src: str, off: int) -> Column:
    return _col(sql_u128_text(_src(src), off))


def i128_text(src: str, off: int) -> Column:
    return _col(sql_i128_text(_src(src), off))


def key_hex(src: str, off: int) -> Column:
    return _col(sql_key_hex(_src(src), off))


def key_bytes(src: str, off: int) -> Column:
    return _col(sql_slice(_src(src), off, 32))
