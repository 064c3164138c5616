"""Base58 text of 32-byte public keys.

Spark has no base58 codec, so encoding runs as an Arrow-batched pandas
UDF that converts a whole batch at once with numpy (long division of the
key bytes by 58, all rows in parallel). Decoding is only needed for small
parameter lists such as the searched mints.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship these helpers with the UDFs, so executors need no copy of the package.
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

# The Bitcoin base58 alphabet used for Solana addresses.
ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_ALPHABET_BYTES = np.frombuffer(ALPHABET.encode(), dtype=np.uint8)
_INDEX = {c: i for i, c in enumerate(ALPHABET)}
_KEY_LEN = 32
_DIGITS = 44  # 58^44 > 256^32


def encode_keys(keys: list) -> list:
    """Base58 text of each 32-byte key (None stays None; other lengths use a scalar path)."""
    out: list = [None] * len(keys)
    idx = [i for i, k in enumerate(keys) if k is not None and len(k) == _KEY_LEN]
    if idx:
        num = np.frombuffer(b"".join(bytes(keys[i]) for i in idx), dtype=np.uint8).reshape(-1, _KEY_LEN).astype(np.uint32)
        digits = np.empty((len(idx), _DIGITS), dtype=np.uint8)
        for d in range(_DIGITS - 1, -1, -1):
            rem = np.zeros(len(idx), dtype=np.uint32)
            for j in range(_KEY_LEN):
                cur = rem * 256 + num[:, j]
                num[:, j] = cur // 58
                rem = cur % 58
            digits[:, d] = rem
        text = _ALPHABET_BYTES[digits]
        nonzero = digits != 0
        first_digit = np.where(nonzero.any(axis=1), nonzero.argmax(axis=1), _DIGITS)
        key_mat = np.frombuffer(b"".join(bytes(keys[i]) for i in idx), dtype=np.uint8).reshape(-1, _KEY_LEN)
        knz = key_mat != 0
        zero_bytes = np.where(knz.any(axis=1), knz.argmax(axis=1), _KEY_LEN)
        start = first_digit - zero_bytes
        rows = text.tobytes()
        for n, i in enumerate(idx):
            s = int(start[n])
            if s < 0:
                out[i] = "1" * (-s) + rows[n * _DIGITS : (n + 1) * _DIGITS].decode()
            else:
                out[i] = rows[n * _DIGITS + s : (n + 1) * _DIGITS].decode()
    for i, k in enumerate(keys):
        if k is not None and len(k) != _KEY_LEN:
            out[i] = _encode_scalar(bytes(k))
    return out


def _encode_scalar(b: bytes) -> str:
    n = int.from_bytes(b, "big")
    s = []
    while n:
        n, r = divmod(n, 58)
        s.append(ALPHABET[r])
    zeros = len(b) - len(b.lstrip(b"\0"))
    return "1" * zeros + "".join(reversed(s))


def decode_key(text: str | None) -> bytes | None:
    """The 32 bytes a base58 key decodes to, or None if it is not one."""
    if text is None or text == "":
        return None
    n = 0
    for ch in text:
        v = _INDEX.get(ch)
        if v is None:
            return None
        n = n * 58 + v
    zeros = len(text) - len(text.lstrip("1"))
    body = n.to_bytes((n.bit_length() + 7) // 8, "big") if n else b""
    raw = b"\0" * zeros + body
    return raw if len(raw) == _KEY_LEN else None


@F.pandas_udf(T.StringType())
def _b58encode(s: pd.Series) -> pd.Series:
    return pd.Series(encode_keys(s.tolist()), index=s.index, dtype=object)


@F.pandas_udf(T.BinaryType())
def _b58decode(s: pd.Series) -> pd.Series:
    return pd.Series([decode_key(x) for x in s.tolist()], index=s.index, dtype=object)


def b58encode(binary_col: Column) -> Column:
    """Base58 text of a binary key column."""
    return _b58encode(binary_col)


def b58decode(text_col: Column) -> Column:
    """32-byte binary of base58 text, null when the text is not a 32-byte key."""
    return _b58decode(text_col)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _b58encode_lists(s: pd.Series) -> pd.Series:
    lengths = [0 if v is None else len(v) for v in s.tolist()]
    flat = [k for v in s.tolist() if v is not None for k in v]
    text = encode_keys(flat)
    out, i = [], 0
    for v, n in zip(s.tolist(), lengths):
        out.append(None if v is None else text[i : i + n])
        i += n
    return pd.Series(out, index=s.index, dtype=object)


def b58encode_array(keys: Column) -> Column:
    """Base58 text of every key in an array of binary keys (one Arrow round trip per batch)."""
    return _b58encode_lists(keys)
