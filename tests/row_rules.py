"""Brute-force, row-at-a-time statements of the rules, used to check the jobs."""

from __future__ import annotations

import re
import struct

FIELDS = [
    ("timestamp", 1, "timestamp", "string", True),
    ("source_ip", 2, "source-ip", "string", True),
    ("dest_ip", 3, "dest-ip", "string", True),
    ("message_type", 4, "message-type", "string", True),
    ("sequence_number", 5, "sequence-number", "int32", True),
    ("imsi", 6, "imsi", "string", False),
    ("msisdn", 7, "msisdn", "string", False),
    ("teid", 8, "teid", "string", False),
    ("cause", 9, "cause", "string", False),
    ("user_location", 10, "user-location", "string", False),
    ("bearer_context", 11, "bearer-context", "string", False),
    ("dpi_ip", 12, "dpi_ip", "string", False),
    ("size", 13, "size", "double", True),
]


def jtrim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and s[i] <= " ":
        i += 1
    while j > i and s[j - 1] <= " ":
        j -= 1
    return s[i:j]


def strip_bom(s: str) -> str:
    return s[1:] if s.startswith("﻿") else s


def attributes(value: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for piece in re.split(r",[ \t\n\x0b\f\r]*", strip_bom(value)):
        if "=" in piece:
            k, v = piece.split("=", 1)
            out.pop(jtrim(k), None)
            out[jtrim(k)] = jtrim(v)
    return out


def parse_int32(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    n = int(s)
    return n if -(2**31) <= n < 2**31 else None


def parse_double(s):
    if s is None or not re.fullmatch(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)", s):
        return None
    return float(s.rstrip("dDfF"))


def typed_line(value: str):
    """(fields dict, reason) of one log line."""
    a = attributes(value)
    required = ["timestamp", "source-ip", "dest-ip", "message-type", "sequence-number", "size"]
    if any(k not in a for k in required):
        return None, "missing_field"
    seq = parse_int32(a["sequence-number"])
    if seq is None:
        return None, "bad_sequence_number"
    size = parse_double(a["size"])
    if size is None:
        return None, "bad_size"
    fields = {}
    for name, _tag, key, kind, _req in FIELDS:
        fields[name] = {"int32": seq, "double": size}.get(kind, a.get(key))
    return fields, None


# ------------------------------------------------------------------ wire


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode(fields: dict) -> bytes:
    out = bytearray()
    for name, tag, _key, kind, _req in FIELDS:
        v = fields.get(name)
        if v is None:
            continue
        if kind == "string":
            b = v.encode("utf-8")
            out += _varint(tag << 3 | 2) + _varint(len(b)) + b
        elif kind == "int32":
            out += _varint(tag << 3) + _varint(v)
        else:
            out += _varint(tag << 3 | 1) + struct.pack("<d", v)
    return bytes(out)


class Malformed(Exception):
    pass


def _read_varint(b: bytes, i: int) -> tuple[int, int]:
    n = shift = 0
    for k in range(10):
        if i >= len(b):
            raise Malformed
        c = b[i]
        i += 1
        n |= (c & 0x7F) << shift
        shift += 7
        if not c & 0x80:
            return n, i
    raise Malformed


def _skip(b: bytes, i: int, wire: int, field: int) -> int:
    if wire == 0:
        return _read_varint(b, i)[1]
    if wire == 1:
        if i + 8 > len(b):
            raise Malformed
        return i + 8
    if wire == 5:
        if i + 4 > len(b):
            raise Malformed
        return i + 4
    if wire == 2:
        n, i = _read_varint(b, i)
        if i + n > len(b):
            raise Malformed
        return i + n
    if wire == 3:
        while True:
            key, i = _read_varint(b, i)
            f, w = key >> 3, key & 7
            if f == 0:
                raise Malformed
            if w == 4:
                if f != field:
                    raise Malformed
                return i
            i = _skip(b, i, w, f)
    raise Malformed


def decode(b: bytes | None):
    """(fields, error) of one wire value."""
    if not b:
        return None, "missing_field"
    kinds = {tag: (name, kind) for name, tag, _k, kind, _r in FIELDS}
    got: dict = {}
    i = 0
    try:
        while i < len(b):
            key, i = _read_varint(b, i)
            field, wire = key >> 3, key & 7
            if field == 0 or wire in (4, 6, 7):
                raise Malformed
            spec = kinds.get(field)
            expected = {"string": 2, "int32": 0, "double": 1}.get(spec[1]) if spec else None
            if spec is None or wire != expected:
                i = _skip(b, i, wire, field)
                continue
            name, kind = spec
            if kind == "string":
                n, i = _read_varint(b, i)
                if i + n > len(b):
                    raise Malformed
                got[name] = b[i : i + n].decode("utf-8", "replace")
                i += n
            elif kind == "int32":
                n, i = _read_varint(b, i)
                n &= 0xFFFFFFFF
                got[name] = n - (1 << 32) if n >= 1 << 31 else n
            else:
                if i + 8 > len(b):
                    raise Malformed
                got[name] = struct.unpack("<d", b[i : i + 8])[0]
                i += 8
    except Malformed:
        return None, "malformed"
    if any(name not in got for name, _t, _k, _kind, req in FIELDS if req):
        return None, "missing_field"
    return {name: got.get(name) for name, *_ in FIELDS}, None
