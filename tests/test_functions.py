"""Column functions on small, hand-made rows, including odd ones."""

import math
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sigtally.functions.address import ip_prefix
from sigtally.functions.timefmt import epoch_ms, event_time, label_ms, window_end_ms
from sigtally.functions.wire import decode_array, encode_message, int32_be_bytes, varint

from . import row_rules as R


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "address, expected",
    [("1.2.3.4", "1.2"), ("a.b", "a.b"), ("1..3", "1."), (".2", ".2"), (" 10.5.3.4", " 10.5"), ("10.5..", "10.5"),
     ("1", None), ("1.", None), ("1..", None), ("::1", None), ("", None), ("..", None), ("10。5.1", "10。5.1")],
)
def test_ip_prefix(spark, address, expected):
    assert one(spark, ip_prefix(F.col("s")), address) == expected


@pytest.mark.parametrize(
    "text, ok",
    [("2024/09/06 16:18:49.000", True), ("2024-09-06 16:18:49.000", False), ("2024/09/06T16:18:49.000", False),
     ("2024/09/06 16:18:49", False), ("2024/09/06 16:18:49.5", False), ("2024/02/30 00:00:00.000", False),
     ("2024/09/06 24:00:00.000", False), ("2024/09/06 16:18:60.000", False), (" 2024/09/06 16:18:49.000", False)],
)
def test_event_time_shape(spark, text, ok):
    assert (one(spark, event_time(F.col("s")), text) is not None) == ok


def test_event_time_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ms = one(spark, epoch_ms(event_time(F.col("s"))), "2024/01/01 00:00:10.250")
        label = one(spark, label_ms(window_end_ms(F.col("n"), 10_000)), ms, "n bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ms == 1704067210250
    assert label == "2024-01-01 00:00:20.000"


def test_window_boundary_falls_in_later_window(spark):
    assert one(spark, window_end_ms(F.col("n"), 10_000), 20_000, "n bigint") == 30_000


@pytest.mark.parametrize("n, hexkey", [(258, "00000102"), (-2, "FFFFFFFE"), (0, "00000000"), (2**31 - 1, "7FFFFFFF")])
def test_topic_key(spark, n, hexkey):
    assert bytes(one(spark, int32_be_bytes(F.col("n")), n, "n int")).hex().upper() == hexkey


@pytest.mark.parametrize("n", [0, 1, 127, 128, 300, 2**31 - 1, -1, -(2**31), 2**35])
def test_varint(spark, n):
    assert bytes(one(spark, varint(F.col("n")), n, "n bigint")) == R._varint(n)


MESSAGE_SCHEMA = (
    "timestamp string, source_ip string, dest_ip string, message_type string, sequence_number int, imsi string, "
    "msisdn string, teid string, cause string, user_location string, bearer_context string, dpi_ip string, size double"
)


def _message(**kw):
    # Made-up subscriber values for the test.
    base = dict(timestamp="2024/01/01 00:00:01.250", source_ip="10.200.0.1", dest_ip="10.100.0.2",
                message_type="Create Session Request", sequence_number=7, imsi="001010000000001", msisdn=None,
                teid=None, cause="", user_location="é" * 300, bearer_context=None, dpi_ip=None, size=5.5)
    base.update(kw)
    return base


@pytest.mark.parametrize(
    "msg",
    [_message(), _message(sequence_number=-5, size=float("nan")), _message(size=-0.0, cause=None, imsi=None),
     _message(source_ip="", timestamp="bad", size=1e300)],
)
def test_encode_matches_row_rules_and_decodes_back(spark, msg):
    names = [f[0] for f in R.FIELDS]
    row = spark.createDataFrame([tuple(msg[n] for n in names)], MESSAGE_SCHEMA)
    got = bytes(row.select(encode_message().alias("v")).first()["v"])
    assert got == R.encode(msg)
    decoded = decode_array(pa.array([got]), names).to_pylist()[0]
    assert decoded.pop("error") is None
    for n in names:
        a, b = decoded[n], msg[n]
        if isinstance(b, float) and math.isnan(b):
            assert math.isnan(a)
        else:
            assert (a if a == a else None) == b, n


def test_nan_payload_bits_survive_encoding(spark):
    bits = 0x7FF8000000000123
    x = struct.unpack("<d", struct.pack("<Q", bits))[0]
    row = spark.createDataFrame([tuple(_message(size=x)[f[0]] for f in R.FIELDS)], MESSAGE_SCHEMA)
    got = bytes(row.select(encode_message().alias("v")).first()["v"])
    assert got[-8:] == struct.pack("<Q", bits)


def test_decode_odd_payloads():
    good = R.encode(_message())
    # Fields out of order, a repeated size (last wins) and an unknown tag 14.
    shuffled = good[::1]
    tail = R._varint(13 << 3 | 1) + struct.pack("<d", 9.0) + R._varint(14 << 3) + R._varint(3)
    cases = [
        (good, None),
        (good + tail, None),
        (R._varint(13 << 3 | 1) + struct.pack("<d", 1.0) + shuffled, None),
        (good[:-3], "malformed"),
        (b"", "missing_field"),
        (None, "missing_field"),
        (b'{"timestamp": "x"}', "malformed"),
        (R.encode({**_message(), "dest_ip": None}), "missing_field"),
        (R._varint(1 << 3 | 2) + R._varint(2) + b"\xff\xfe" + good, None),
    ]
    found = decode_array(pa.array([c[0] for c in cases], pa.binary()), [f[0] for f in R.FIELDS]).to_pylist()
    for (value, err), row in zip(cases, found):
        assert row["error"] == err, value
        assert R.decode(value)[1] == err
    assert found[1]["size"] == 9.0
    assert found[2]["size"] == 5.5
