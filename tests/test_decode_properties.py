"""Property test: decoding equals a plain-Python reading of the same rules on
random messages. Every message is generated (made up) by the test."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lastmile.operators.orders import decode_orders
from lastmile.schemas import ORDER_FEED

WIRE_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$")
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

ints = st.integers(min_value=-2**70, max_value=2**70)
scalars = st.one_of(st.none(), st.booleans(), ints, st.floats(allow_nan=False, allow_infinity=False),
                    st.text(max_size=8))
times = st.one_of(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda d: d.isoformat()),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda d: d.isoformat() + "Z"),
    st.sampled_from(["2024-02-30T00:00:00", "2024-01-01T24:00:00", "2024-01-01 10:00:00",
                     "2024-01-01T10:00:00.1234567", "2024-01-01T10:00:00+01:00", "", "nope"]),
    ints, st.none())
lines = st.lists(st.fixed_dictionaries(
    {"item_id": st.one_of(st.integers(-5, 300), st.integers(2**31, 2**33), st.text(max_size=3)),
     "quantity": st.one_of(st.integers(1, 3), st.integers(100000, 900000), st.none())}), max_size=4)
orders = st.fixed_dictionaries(
    {},
    optional={
        "order_id": st.one_of(st.integers(0, 10**6), st.integers(-10, -1), st.integers(2**63, 2**64),
                              st.text(alphabet="0123456789", min_size=1, max_size=4), st.floats(0, 10)),
        "zipcode": st.one_of(st.text(max_size=8), st.none(), st.integers(0, 9999)),
        "item_id": st.one_of(lines, st.none(), st.text(max_size=3), st.lists(scalars, max_size=2)),
        "timestamp": times,
        "note": scalars,
    })
values = st.one_of(orders.map(lambda o: json.dumps(o).encode()),
                   st.binary(max_size=12), st.none(),
                   orders.map(lambda o: json.dumps(o).encode()[:-3]))


def python_decode(raw: bytes | None):
    if raw is None:
        return None
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    oid = obj.get("order_id")
    if type(oid) is not int or not -2**63 <= oid < 2**63:
        return None
    ts = obj.get("timestamp")
    if type(ts) is not str or not WIRE_TIME.match(ts):
        return None
    try:
        when = dt.datetime.fromisoformat(ts.rstrip("Z"))
    except ValueError:
        return None
    items = obj.get("item_id")
    if items is not None:
        if not isinstance(items, list):
            return None
        for e in items:
            if not isinstance(e, dict):
                return None
            for k in ("item_id", "quantity"):
                if type(e.get(k)) is not int or not -2**31 <= e[k] < 2**31:
                    return None
        items = [(e["item_id"], e["quantity"]) for e in items]
    zipcode = obj.get("zipcode")
    if zipcode is not None and not isinstance(zipcode, str):
        zipcode = json.dumps(zipcode)
    return oid, zipcode, items, when


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(values, min_size=40, max_size=120))
def test_decode_matches_python_rules(spark, batch):
    rows = [(0, i, T0 + dt.timedelta(seconds=i), None, v) for i, v in enumerate(batch)]
    decoded = decode_orders(spark.createDataFrame(rows, ORDER_FEED)).collect()
    assert len(decoded) == len(batch)
    for r in decoded:
        want = python_decode(batch[r.msg_offset])
        got = None
        if r.valid:
            items = None if r.items is None else [(x.item_id, x.quantity) for x in r.items]
            got = (r.order_id, r.zipcode, items, r.order_ts)
        assert got == want, (batch[r.msg_offset], got, want)


statuses_bodies = st.fixed_dictionaries(
    {},
    optional={
        "order_id": st.one_of(st.integers(-10, 10**6), st.integers(2**63, 2**64),
                              st.text(alphabet="0123456789 +-", min_size=0, max_size=5), st.floats(0, 10),
                              st.none(), st.lists(st.integers(0, 3), max_size=2)),
        "tracking_number": st.one_of(st.text(max_size=60), st.none(), st.integers(0, 9)),
        "status": st.one_of(st.sampled_from(["delivered", "not_delivered", "cancelled", " Delivered ", ""]),
                            st.text(max_size=25), st.none(), st.booleans()),
        "status_time": times,
        "driver_note": scalars,
    })


def python_status(endpoint: str, body: str | None):
    if endpoint != "/send-status" or body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    oid = obj.get("order_id")
    if type(oid) is int:
        order_id = oid
    elif type(oid) is str and oid.isascii() and oid.isdigit():
        order_id = int(oid)
    else:
        return None
    if not -2**63 <= order_id < 2**63:
        return None
    tn, status, when = obj.get("tracking_number"), obj.get("status"), obj.get("status_time")
    if type(tn) is not str or len(tn) > 50 or type(status) is not str or len(status) > 20:
        return None
    if type(when) is not str or not WIRE_TIME.match(when):
        return None
    try:
        moment = dt.datetime.fromisoformat(when.rstrip("Z"))
    except ValueError:
        return None
    return order_id, tn, status, moment


posts = st.tuples(st.sampled_from(["/send-status", "/send-status", "/debug-send-status"]),
                  st.one_of(statuses_bodies.map(json.dumps), st.text(max_size=10)))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(posts, min_size=40, max_size=120))
def test_status_validation_matches_python_rules(spark, batch):
    from lastmile.operators.statuses import status_validate
    from lastmile.schemas import STATUS_FEED

    rows = [(i, T0, endpoint, body) for i, (endpoint, body) in enumerate(batch)]
    checked = status_validate(spark.createDataFrame(rows, STATUS_FEED)).collect()
    assert len(checked) == len(batch)
    for r in checked:
        want = python_status(*batch[r.recv_id])
        got = None if r.reject_reason is not None else (r.order_id, r.tracking_number, r.status, r.status_date)
        assert got == want, (batch[r.recv_id], got, want)
