"""Properties of the operators, and checks on the physical plans."""

import math
import random

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sigtally.functions.wire import _decode_each, _decode_plain, decode_array, encode_message
from sigtally.operators.traffic import project_traffic, valid_traffic, window_totals
from sigtally.plans import message_jobs

from . import row_rules as R
from .conftest import data
from .test_functions import MESSAGE_SCHEMA

NAMES = [f[0] for f in R.FIELDS]

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
optional_text = st.none() | text
messages = st.fixed_dictionaries(
    {
        "timestamp": text, "source_ip": text, "dest_ip": text, "message_type": text,
        "sequence_number": st.integers(-(2**31), 2**31 - 1),
        "imsi": optional_text, "msisdn": optional_text, "teid": optional_text, "cause": optional_text,
        "user_location": optional_text, "bearer_context": optional_text, "dpi_ip": optional_text,
        "size": st.floats(allow_nan=True, allow_infinity=True),
    }
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(messages, min_size=1, max_size=30))
def test_decoding_inverts_encoding(spark, batch):
    df = spark.createDataFrame([tuple(m[n] for n in NAMES) for m in batch], MESSAGE_SCHEMA)
    values = [bytes(r.v) for r in df.select(encode_message().alias("v")).collect()]
    assert values == [R.encode(m) for m in batch]
    decoded = decode_array(pa.array(values), NAMES).to_pylist()
    for m, row in zip(batch, decoded):
        assert row["error"] is None
        for n in NAMES:
            got, want = row[n], m[n]
            if isinstance(want, float) and math.isnan(want):
                assert math.isnan(got)
            elif want is None:
                assert got is None or (isinstance(got, float) and math.isnan(got))
            else:
                assert got == want, n


def test_damaged_records_decode_as_the_runtime_does(spark):
    """Bytes of real records are changed, cut, added and put in at random, which the test makes up."""
    rng = random.Random(12)
    values = [r.value for r in spark.read.parquet(data("sf0.001") + "/s11_topic_records.parquet").select("value").collect() if r.value]
    damaged = [None, b""]
    for _ in range(20_000):
        value = bytearray(rng.choice(values))
        for _ in range(rng.choice([0, 1, 3])):
            at = rng.randrange(len(value) + 1)
            value[at : at + rng.choice([0, 1, 1, 500])] = rng.randbytes(rng.choice([0, 1, 1, 5]))
        damaged.append(bytes(value))
    values = pa.array(damaged, pa.binary())
    assert len(_decode_plain(values, NAMES)[1]) < len(damaged) - 1000  # both ways are used
    for names in (NAMES, ["timestamp", "size"]):
        assert repr(decode_array(values, names).to_pylist()) == repr(_decode_each(values, names).to_pylist())


def test_window_totals_add_up_to_the_input(spark):
    msgs = spark.read.parquet(data("sf0.001") + "/s11_messages.parquet")
    usable = valid_traffic(project_traffic(msgs)).where(~F.isnan("size"))
    total_in = usable.agg(F.sum("size")).first()[0]
    total_out = window_totals(usable).agg(F.sum("size")).first()[0]
    assert math.isclose(total_in, total_out, rel_tol=1e-9)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_batch_has_one_shuffle_and_no_python(spark):
    plan = _plan(message_jobs.prefix_traffic_messages(spark, data("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(message_jobs.prefix_traffic_messages(spark, data("sf0.001")))
    assert "ReadSchema: struct<timestamp:string,source_ip:string,size:double>" in plan


KEYS = ["timestamp", "source-ip", "dest-ip", "message-type", "sequence-number", "size", "imsi", "cause",
        "user-location", "dpi_ip", "dpi-ip", "Source-IP", "apn", ""]
piece = st.one_of(
    st.tuples(st.sampled_from(["", " ", "\t", "\x0b", "\x01"]), st.sampled_from(KEYS), st.sampled_from(["", " ", "\t"]),
              st.text(alphabet="ab=={}[] 0123456789.+-eEdfNaI\t\r", max_size=12)).map(lambda t: f"{t[0]}{t[1]}{t[2]}={t[3]}"),
    st.text(alphabet="ab {}[]\t", max_size=6),
)
lines = st.tuples(st.booleans(), st.lists(piece, max_size=12), st.sampled_from([",", ", ", ",\t", ",\r\n ", ",  "])).map(
    lambda t: ("﻿" if t[0] else "") + t[2].join(t[1])
)


def _replay(rows, key, delay=5000, width=10000):
    """Brute force: in key order, drop a row when its window end is at or before
    the greatest event time of strictly earlier rows minus the delay."""
    late = {}
    for r in rows:
        earlier = [o["event_ms"] for o in rows if key(o) < key(r)]
        end = r["event_ms"] - r["event_ms"] % width + width
        late[r["id"]] = bool(earlier) and end <= max(earlier) - delay
    return late


DAY_MS = 86_400_000
event_rows = st.lists(
    st.tuples(st.integers(0, 40), st.integers(-3, 3), st.integers(0, 3 * DAY_MS // 1000), st.integers(0, 999)),
    min_size=1, max_size=60,
)


addresses = st.text(alphabet="10.2 a:\t。", max_size=10)
times = st.one_of(
    st.text(alphabet="0123456789/:. -T", max_size=25),
    st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
              st.integers(0, 61), st.integers(0, 999)).map(lambda t: "%04d/%02d/%02d %02d:%02d:%02d.%03d" % t),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(addresses, times), min_size=1, max_size=60))
def test_prefix_and_event_time_follow_the_rules(spark, batch):
    import datetime
    import re

    from sigtally.functions.address import ip_prefix
    from sigtally.functions.timefmt import epoch_ms, event_time

    def prefix(ip):
        parts = ip.split(".")
        while parts and parts[-1] == "":
            parts.pop()
        return parts[0] + "." + parts[1] if len(parts) >= 2 else None

    def millis(text):
        if not re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}", text):
            return None
        try:
            t = datetime.datetime.strptime(text, "%Y/%m/%d %H:%M:%S.%f")
        except ValueError:
            return None
        return (t - datetime.datetime(1970, 1, 1)) // datetime.timedelta(milliseconds=1)

    df = spark.createDataFrame(batch, "ip string, ts string")
    got = [(r.p, r.ms) for r in df.select(ip_prefix(F.col("ip")).alias("p"), epoch_ms(event_time(F.col("ts"))).alias("ms")).collect()]
    assert got == [(prefix(ip), millis(ts)) for ip, ts in batch]
