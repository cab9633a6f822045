"""Records with unknown fields are recovered once, by the rules that hold for all others."""

import datetime as dt

from adfeeds.functions.tokens import Policy
from adfeeds.plans import queries as q
from adfeeds.plans.ingest import create_sinks
from adfeeds.plans.recovery import known_fields
from adfeeds.sources.bus import BUS_SCHEMA
from adfeeds.sources.rest import API_SCHEMA

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
POLICY = Policy.every_feed(b"made-up key for tests", 100)
# Made-up messages: text, and the SiteTag of the recovered record, if any.
MESSAGES = [
    ('{"SiteTag": "ok"}', None),
    ('{"SiteTag": "a", "new": {"x": [1, "}"], "x": 2}, "Revenue": 1.50}', "a"),
    ('{"sitetag": "b", "SiteTag" : "B,\\\\"}', 'B,\\'),
    ('{"SiteTag": "c", "new": 1, "Clicks": 7.5}', None),
    ('{"SiteTag": "d", "new": 1, "new": 2}', None),
    ('{"SiteTag": {"x": 1, "x": 2}, "new": 1}', None),
    ('{"new": null}', None),
    ('{"SiteTag": "e", "new": 1', None),
]


def test_fields_stay_as_written():
    text = '{ "x":[{"SiteTag":1}], "Revenue" : 1.500e2 ,"\\u0053iteTag":"a,}" }'
    assert known_fields(text) == '{ "Revenue" : 1.500e2 ,"\\u0053iteTag":"a,}" }' and known_fields("{}") == known_fields('{"a": 1}') == "{}"


def test_no_recovered_record_was_accepted_before(spark, small):
    found = q.recover_unknown_field_records(spark, small)
    rows = found.collect()
    accepted = {r["msg_id"] for r in q.decode_bus_messages(spark, small).select("msg_id").collect()}
    assert rows and len({(r["feed"], r["source_id"], r["pos"]) for r in rows}) == len(rows)
    assert not accepted & {r["source_id"] for r in rows if r["feed"] == "messages"}
