"""Protobuf (proto2) wire format of a signalling message.

Encoding is written with built-in Spark expressions only and needs no Python (the
double's raw bits come from ``reflect``, which runs outside code generation): each present field is emitted once in ascending
tag order, strings as UTF-8 with a varint length, ``sequence_number`` as a
varint (negative numbers take ten bytes) and ``size`` as an 8-byte
little-endian double holding its raw bits (NaN payloads survive).

Decoding has to walk bytes in any field order, so it runs as an Arrow-batched
UDF: plain records are decoded together with NumPy, and the protobuf runtime
takes the rest. It accepts any field order, repeated tags
(last wins) and unknown tags, turns invalid UTF-8 into U+FFFD, and reports
``malformed`` for bytes that are not a protobuf encoding and
``missing_field`` when a required tag (1-5, 13) is absent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import MESSAGE_FIELDS, Field

_WIRE_VARINT = 0
_WIRE_FIXED64 = 1
_WIRE_LENGTH = 2


def _tag_byte(field: Field) -> Column:
    wire = {"string": _WIRE_LENGTH, "int32": _WIRE_VARINT, "double": _WIRE_FIXED64}[field.kind]
    return F.unhex(F.lit(f"{(field.tag << 3) | wire:02X}"))


def varint(n: Column, max_bytes: int = 10) -> Column:
    """Base-128 varint of a BIGINT read as an unsigned 64-bit number."""
    n = n.cast("bigint")
    groups = [F.shiftrightunsigned(n, 7 * i) for i in range(max_bytes)]
    hex_bytes = []
    for i in range(max_bytes):
        low = groups[i].bitwiseAND(F.lit(0x7F))
        # The last byte never continues (and a 70-bit shift would wrap around).
        more = groups[i + 1] != 0 if i + 1 < max_bytes else F.lit(False)
        byte = F.when(more, low.bitwiseOR(F.lit(0x80))).otherwise(low)
        hex_byte = F.lpad(F.hex(byte), 2, "0")
        hex_bytes.append(hex_byte if i == 0 else F.when(groups[i] != 0, hex_byte).otherwise(F.lit("")))
    return F.unhex(F.concat(*hex_bytes))


def double_le_bytes(x: Column) -> Column:
    """The eight raw IEEE-754 bytes of a DOUBLE, least significant first."""

    def java_static(cls: str, method: str, arg: Column) -> Column:
        return F.call_function("reflect", F.lit(cls), F.lit(method), arg).cast("bigint")

    # reflect cannot pass NULL to a primitive double, so NULL stays NULL here.
    bits = java_static("java.lang.Double", "doubleToRawLongBits", x)
    little_endian = java_static("java.lang.Long", "reverseBytes", bits)
    return F.when(x.isNotNull(), F.unhex(F.lpad(F.hex(little_endian), 16, "0")))


def int32_be_bytes(n: Column) -> Column:
    """Four bytes, big-endian two's complement: the topic key of a message."""
    return F.unhex(F.substring(F.lpad(F.hex(n.cast("bigint")), 16, "0"), 9, 8))


def _field_bytes(field: Field, value: Column) -> Column:
    if field.kind == "string":
        payload = F.concat(varint(F.octet_length(value), max_bytes=5), value.cast("binary"))
    elif field.kind == "int32":
        payload = varint(value.cast("bigint"))
    else:
        payload = double_le_bytes(value)
    chunk = F.concat(_tag_byte(field), payload)
    return F.coalesce(chunk, F.lit(bytearray())) if not field.required else chunk


def encode_message(cols: dict[str, Column] | None = None) -> Column:
    """Wire bytes of a message whose fields are the columns named as in
    ``MESSAGE_FIELDS`` (or given in ``cols``). NULL optional fields are omitted;
    a NULL required field gives NULL bytes."""
    cols = cols or {}
    return F.concat(*[_field_bytes(f, cols.get(f.name, F.col(f.name))) for f in MESSAGE_FIELDS])


# ---------------------------------------------------------------- decoding

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"

def message_class():
    """A protobuf class for the message layout, built from a descriptor at run
    time (nothing unpicklable is shipped with a task).
    Strings are declared ``bytes`` (same wire type) so invalid UTF-8 can be
    replaced rather than rejected."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="sigtally_s11.proto", package="sigtally", syntax="proto2")
    msg = fdp.message_type.add(name="S11Message")
    fd = descriptor_pb2.FieldDescriptorProto
    kinds = {"string": fd.TYPE_BYTES, "int32": fd.TYPE_INT32, "double": fd.TYPE_DOUBLE}
    for f in MESSAGE_FIELDS:
        msg.field.add(
            name=f.name,
            number=f.tag,
            type=kinds[f.kind],
            label=fd.LABEL_REQUIRED if f.required else fd.LABEL_OPTIONAL,
        )
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("sigtally.S11Message"))


def decode_array(values: pa.Array, names: list[str], cls=None) -> pa.StructArray:
    """The fields ``names`` and ``error`` of each wire value. All are null where there is an
    error, and absent fields are null; a NaN size stays NaN.

    Plain records are decoded together, the next field of all of them at a time. The others go
    through the protobuf runtime one by one.
    """
    plain, others = _decode_plain(values, names)
    if not len(others):
        return plain
    order = np.arange(len(values))
    order[others] = len(values) + np.arange(len(others))
    return pa.concat_arrays([plain, _decode_each(values.take(pa.array(others)), names, cls)]).take(pa.array(order))


_ARROW = {"string": pa.string(), "int32": pa.int32(), "double": pa.float64()}
#: What a tag's first byte says of the field's place in the layout; -1 for anything unknown.
_WIRE = {"string": 2, "int32": 0, "double": 1}
_FIELD_AT = np.full(256, -1)
_FIELD_AT[[f.tag << 3 | _WIRE[f.kind] for f in MESSAGE_FIELDS]] = range(len(MESSAGE_FIELDS))
_IS_TEXT = np.array([f.kind == "string" for f in MESSAGE_FIELDS] + [False])  # the last is for -1
_NUMBER = next(i for i, f in enumerate(MESSAGE_FIELDS) if f.kind == "int32")
#: Bytes that may be read past a value's end before that is noticed.
_MARGIN = 16


def _decode_plain(values: pa.Array, names: list[str]) -> tuple[pa.StructArray, np.ndarray]:
    """The decoded values, and the places of those left to the runtime: damaged ones, and those
    with unknown fields, numbers of 2^28 and more or below 0, texts of 16 KB and more, or other
    characters than ASCII in ``names``."""
    values = values.cast(pa.binary())
    count = len(values)
    bounds = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + count + 1].astype(np.int64)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    data, bounds = np.concatenate([data, np.zeros(_MARGIN, np.uint8)]), bounds - bounds[0]
    at, end = bounds[:-1].copy(), bounds[1:]
    starts = np.zeros((len(MESSAGE_FIELDS), count), np.int64)
    sizes = np.full((len(MESSAGE_FIELDS), count), -1)  # below 0: absent
    plain = np.ones(count, bool)
    rows = np.nonzero(at < end)[0]
    while len(rows):
        here = at[rows]
        field = _FIELD_AT[data[here]]
        text, first, second = _IS_TEXT[field], data[here + 1], data[here + 2]
        long = text & (first >= 128)
        size = np.where(text, first & 127, 8) + np.where(long, second.astype(np.int64) << 7, 0)
        start = here + 1 + text + long
        known = (field >= 0) & ~(long & (second >= 128))
        numbers = np.nonzero(field == _NUMBER)[0]
        last = data[here[numbers, None] + np.arange(1, 5)] < 128
        size[numbers] = last.argmax(axis=1) + 1
        known[numbers] &= last.any(axis=1)
        known &= start + size <= end[rows]
        plain[rows[~known]] = False
        rows, field, start, size = rows[known], field[known], start[known], size[known]
        starts[field, rows], sizes[field, rows] = start, size  # of a repeated field, the last counts
        at[rows] = start + size
        rows = rows[at[rows] < end[rows]]

    complete = (sizes[[i for i, f in enumerate(MESSAGE_FIELDS) if f.required]] >= 0).all(axis=0)
    other_text = np.concatenate([[0], np.cumsum(data >= 128, dtype=np.int32)])
    arrays = []
    for i, f in enumerate(MESSAGE_FIELDS):
        if f.name not in names:
            continue
        absent = (sizes[i] < 0) | ~complete
        start, size = starts[i], np.where(absent, 0, sizes[i])
        if f.kind == "string":
            plain &= other_text[start + size] == other_text[start]
            ends = np.concatenate([[0], np.cumsum(size)])
            texts = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
            valid = pa.py_buffer(np.packbits(~absent, bitorder="little"))
            arrays.append(pa.Array.from_buffers(pa.string(), count, [valid, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(texts)]))
        elif f.kind == "int32":
            parts = [np.where(n < size, (data[start + n] & 127).astype(np.int64) << 7 * n, 0) for n in range(4)]
            arrays.append(pa.array(sum(parts).astype(np.int32), mask=absent))
        else:
            bits = np.ascontiguousarray(data[start[:, None] + np.arange(8)]).view("<f8").ravel()
            arrays.append(pa.array(bits, mask=absent, from_pandas=False))
    errors = pa.array(np.where(complete, "", MISSING_FIELD), mask=complete)
    found = pa.StructArray.from_arrays([*arrays, errors.cast(pa.string())], names=[*(f.name for f in MESSAGE_FIELDS if f.name in names), "error"])
    return found, np.nonzero(~plain)[0]


def _decode_each(values: pa.Array, names: list[str], cls=None) -> pa.StructArray:
    """``decode_array`` by the protobuf runtime."""
    from google.protobuf.message import DecodeError

    msg = (cls or message_class())()
    fields = [f for f in MESSAGE_FIELDS if f.name in names]
    found: dict[str, list] = {f.name: [] for f in fields}
    errors = []
    for value in values.to_pylist():
        error = MISSING_FIELD
        if value:
            try:
                msg.Clear()
                msg.ParseFromString(value)
                error = None if msg.IsInitialized() else MISSING_FIELD
            except (DecodeError, RuntimeError, ValueError):
                error = MALFORMED
        errors.append(error)
        for f in fields:
            x = getattr(msg, f.name) if error is None and (f.required or msg.HasField(f.name)) else None
            found[f.name].append(x.decode("utf-8", "replace") if isinstance(x, bytes) else x)
    arrays = [pa.array(found[f.name], type=_ARROW[f.kind]) for f in fields]
    return pa.StructArray.from_arrays([*arrays, pa.array(errors, type=pa.string())], names=[*(f.name for f in fields), "error"])


def decode_message(value: Column, names: list[str] | None = None) -> Column:
    """Struct of the decoded fields ``names`` (all thirteen by default) plus ``error``: NULL
    when the value decoded, else ``malformed`` or ``missing_field``. Whatever is asked for, all
    required fields must be there."""
    names = [f.name for f in MESSAGE_FIELDS if names is None or f.name in names]

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cls = message_class()  # once per task
        for values in batches:
            yield decode_array(values, names, cls)

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = T.StructType([T.StructField(f.name, f.spark_type) for f in MESSAGE_FIELDS if f.name in names] + [T.StructField("error", T.StringType())])
    # Marked non-deterministic only so that the optimizer never copies the call
    # into a pushed-down filter: each value is decoded exactly once per plan.
    return F.arrow_udf(decode, kind).asNondeterministic()(value)
