"""Layout-driven decoding of account bytes, JVM-side.

Every field is an O(1) binary slice of the account data read with the
helpers of ``tickbook.functions.binary``. Long runs of repeated records
(tick slots) are first cut into one small binary slice per record with
``transform``, then decoded by one record-shaped expression, so the plan
does not grow with the slot count. Two things need Python, each in one
Arrow-batched call per row: base58 text of all keys, and decimal text of the
slots' 128-bit integers, which Spark's own types can't hold.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions import binary as B
from tickbook.functions.base58 import b58encode_array
from tickbook.operators.layouts import (
    BITMAP_EXTENSION,
    ORCA_POSITION,
    ORCA_TICK_ARRAY,
    PERSONAL_POSITION,
    POOL_STATE,
    PROTOCOL_POSITION,
    TICK_ARRAY_STATE,
    WHIRLPOOL,
    Repeat,
    Slots,
    layout_size,
    size_of,
)
from tickbook.operators.staging import reward_maps

_KEYTEXT = "_keytext"
_PER_SLOT = "<per slot>"


_SCALARS = {
    "u8": B.sql_u8,
    "bool": B.sql_flag,
    "u16": B.sql_u16,
    "i32": B.sql_i32,
    "u64": B.sql_u64_text,
    "u64:long": B.sql_u64_long,
    "u128": B.sql_u128_text,
    "i128": B.sql_i128_text,
}


def wide_texts(count: int, width: int, fields: list[tuple[int, bool]]):
    """A batched function from the bytes of ``count`` slot records to the decimal text of their 128-bit integers, slot by slot.

    ``fields``: each integer's offset in the record, and whether it is signed.
    """
    unused, zeros = bytes(width), ["0"] * len(fields)

    def texts(data: bytes | None) -> list[str] | None:
        if data is None:
            return None
        out: list[str] = []
        for at in range(0, count * width, width):
            record = data[at : at + width]
            out += zeros if record == unused else [str(int.from_bytes(record[o : o + 16], "little", signed=signed)) for o, signed in fields]
        return out

    @F.pandas_udf("array<string>")
    def of(data: pd.Series) -> pd.Series:
        return data.map(texts)

    return of


class _Builder:
    """Walks a layout, producing Spark SQL text per field and the list of key offsets.

    Inside slot records (``wide`` given) 128-bit integers are not read by SQL
    but taken from that column, which ``wide_texts`` fills; ``wide_fields``
    tells it where they are.
    """

    def __init__(self, src: str, top: bool = True, wide: str | None = None):
        self.src = src
        self.top = top
        self.wide = wide
        self.key_offsets: list[int] = []
        self.wide_fields: list[tuple[int, bool]] = []
        self.slots: dict[str, tuple[int, int, int, list[tuple[int, bool]]]] = {}

    def key(self, off: int) -> str:
        if not self.top:
            raise ValueError("keys inside slot records are not supported")
        self.key_offsets.append(off)
        return f"{_KEYTEXT}[{len(self.key_offsets) - 1}]"

    def scalar(self, kind: str, off: int) -> str:
        if kind == "key":
            return self.key(off)
        if kind not in _SCALARS:
            raise ValueError(f"unknown field kind {kind!r}")
        if self.wide and kind in ("u128", "i128"):
            self.wide_fields.append((off, kind == "i128"))
            return f"{self.wide}[i * {_PER_SLOT} + {len(self.wide_fields) - 1}]"
        return _SCALARS[kind](self.src, off)

    def field(self, kind, off: int) -> str:
        if isinstance(kind, Repeat):
            width = layout_size(kind.layout)
            if len(kind.layout) == 1:
                only_kind = kind.layout[0][1]
                return "array(" + ", ".join(self.field(only_kind, off + i * width) for i in range(kind.count)) + ")"
            return "array(" + ", ".join(self.struct(kind.layout, off + i * width) for i in range(kind.count)) + ")"
        if isinstance(kind, Slots):
            width = layout_size(kind.layout)
            name = f"_wide{len(self.slots)}"
            builder = _Builder("rec", top=False, wide=name)
            record = builder.struct(kind.layout, 0).replace(_PER_SLOT, str(len(builder.wide_fields)))
            self.slots[name] = (off, kind.count, width, builder.wide_fields)
            slices = f"transform(sequence(0, {kind.count - 1}), i -> substr({self.src}, {off + 1} + i * {width}, {width}))"
            return f"transform({slices}, (rec, i) -> {record})"
        if "[" in kind:
            base_kind, n = kind[:-1].split("[")
            width = size_of(base_kind)
            if base_kind == "key" or self.wide:
                return "array(" + ", ".join(self.scalar(base_kind, off + j * width) for j in range(int(n))) + ")"
            element = _Builder("w", top=False).scalar(base_kind, 0)
            slices = f"transform(sequence(0, {int(n) - 1}), j -> substr({self.src}, {off + 1} + j * {width}, {width}))"
            return f"transform({slices}, w -> {element})"
        return self.scalar(kind, off)

    def struct(self, layout, off: int) -> str:
        parts = []
        for name, kind in layout:
            if not (isinstance(kind, str) and kind.startswith("skip:")):
                parts.append(f"'{name}', {self.field(kind, off)}")
            off += size_of(kind)
        return "named_struct(" + ", ".join(parts) + ")"

    def columns(self, layout, off: int = 8) -> list[str]:
        cols = []
        for name, kind in layout:
            if not (isinstance(kind, str) and kind.startswith("skip:")):
                cols.append(f"{self.field(kind, off)} AS `{name}`")
            off += size_of(kind)
        return cols


def decode_layout(accounts: DataFrame, layout, keep: list[str]) -> DataFrame:
    """Decode ``data`` of every row with ``layout``; returns ``keep`` columns plus the fields."""
    builder = _Builder("data")
    fields = builder.columns(layout)
    staged = accounts.select(*keep, "data")
    if builder.key_offsets:
        keys = "array(" + ", ".join(B.sql_slice("data", o, 32) for o in builder.key_offsets) + ")"
        staged = staged.withColumn(_KEYTEXT, b58encode_array(F.expr(keys)))
    for name, (off, count, width, wide) in builder.slots.items():
        if wide:
            staged = staged.withColumn(name, wide_texts(count, width, wide)(F.expr(B.sql_slice("data", off, count * width))))
    return staged.selectExpr(*[f"`{k}`" for k in keep], *fields)


def _keep(extra: list[str] | None) -> list[str]:
    return ["address", "extraction_timestamp", *(extra or [])]


def decode_orca_pools(whirlpools: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Whirlpool accounts to pool fields in layout order, with ``pubkey`` and the read time."""
    out = decode_layout(whirlpools, WHIRLPOOL, _keep(extra))
    fields = [n for n, _ in WHIRLPOOL]
    return out.select(F.col("address").alias("pubkey"), *fields, "extraction_timestamp", *(extra or []))


def decode_orca_positions(positions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    out = decode_layout(positions, ORCA_POSITION, _keep(extra))
    return out.select(F.col("address").alias("pubkey"), *[n for n, _ in ORCA_POSITION], "extraction_timestamp", *(extra or []))


def decode_orca_tick_arrays(arrays: DataFrame, extra: list[str] | None = None) -> DataFrame:
    out = decode_layout(arrays, ORCA_TICK_ARRAY, _keep(extra))
    return out.select(
        F.col("address").alias("pubkey"), "start_tick_index", "whirlpool", "ticks", "extraction_timestamp", *(extra or [])
    )


def decode_raydium_pools(pools: DataFrame, extra: list[str] | None = None, reward_structs: bool = False) -> DataFrame:
    """PoolState fields; rewards as maps of text, or as typed structs with ``reward_structs``."""
    out = decode_layout(pools, POOL_STATE, _keep(extra))
    names = [n for n, _ in POOL_STATE]

    def reward(n: str) -> Column:
        if reward_structs:
            return F.col(n)
        return reward_maps(F.col(n)).alias(n)

    return out.select(
        "address",
        *[reward(n) if n == "rewardInfos" else F.col(n) for n in names],
        "extraction_timestamp",
        *(extra or []),
    )


def decode_raydium_personal_positions(positions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    out = decode_layout(positions, PERSONAL_POSITION, _keep(extra))
    fields = [n for n, _ in PERSONAL_POSITION if not n.startswith("_")]
    return out.select("address", *fields, "extraction_timestamp", *(extra or []))


def decode_raydium_protocol_positions(positions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    out = decode_layout(positions, PROTOCOL_POSITION, _keep(extra))
    fields = [n for n, _ in PROTOCOL_POSITION if not n.startswith("_")]
    return out.select("address", *fields, "extraction_timestamp", *(extra or []))


def decode_raydium_tick_arrays(arrays: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """TickArrayState accounts; the layout has no initialized flag, so every slot reads false."""
    out = decode_layout(arrays, TICK_ARRAY_STATE, _keep(extra))
    ticks = F.transform(
        "ticks",
        lambda s: F.struct(
            F.lit(False).alias("initialized"),
            s["tick"].alias("tick"),
            s["liquidityNet"].alias("liquidityNet"),
            s["liquidityGross"].alias("liquidityGross"),
            s["feeGrowthOutside0X64"].alias("feeGrowthOutside0X64"),
            s["feeGrowthOutside1X64"].alias("feeGrowthOutside1X64"),
            s["rewardGrowthsOutsideX64"].alias("rewardGrowthsOutsideX64"),
        ),
    )
    return out.select("address", "poolId", "startTickIndex", ticks.alias("ticks"), "extraction_timestamp", *(extra or []))


def decode_raydium_bitmap_extensions(extensions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    out = decode_layout(extensions, BITMAP_EXTENSION, _keep(extra))
    return out.select(
        "address", "poolId", "positiveTickArrayBitmap", "negativeTickArrayBitmap", "extraction_timestamp", *(extra or [])
    )
