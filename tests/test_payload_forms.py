"""Payloads that a lenient JSON parser would take, and what the decoder makes of them."""

import pytest

from landing import ARROW_SCHEMA, messages
from sentryline.functions.codec import decode_dynamic, decode_reports

# Made-up payloads: (text, reason, city, latitude).
CASES = [
    ('{"City": "Delhi", "latitude": 28.5}', None, "Delhi", 28.5),
    ('{"City": 123, "latitude": 28.5}', "bad_field_type", None, 28.5),
    ('{"City": {"a": 1}, "latitude": 28.5}', "bad_field_type", None, 28.5),
    ('{"City": "Delhi", "latitude": "NaN"}', "bad_field_type", "Delhi", None),
    ('{"City": "Delhi", "latitude": "Infinity"}', "bad_field_type", "Delhi", None),
    ('{"City": "Delhi", "latitude": "28.5"}', "bad_field_type", "Delhi", None),
    ('{"City": "Delhi"} more', "malformed_json", None, None),
    ('{"City": "Delhi"}{"City": "Pune"}', "malformed_json", None, None),
    ("{'City': 'Delhi'}", "malformed_json", None, None),
    ('{"City": "Delhi", "latitude": Infinity}', "malformed_json", None, None),
    ('{"City": "Delhi", "latitude": 28.', "malformed_json", None, None),
    ('{"City": NaN, "latitude": NaN}', None, None, None),
    ('{"City": "\\"NaN\\"", "latitude": 1}', None, '"NaN"', 1.0),
    ('{"City": "NaN", "more": {"a": [1, {"b": "}"}], "c": []}}', None, "NaN", None),
    ('{"City": "a \\"City\\": 5, b\\\\", "latitude": -1e1}', None, 'a "City": 5, b\\', -10.0),
    ('{"City": "A", "meta": {"City": 5, "latitude": "x"}}', None, "A", None),
    ('{"City": "A", "deep": ' + "[" * 300 + '{"City": 1}' + "]" * 300 + "}", None, "A", None),
    ('{"City": "A", "deep": ' + "[" * 300 + "]" * 299 + "}", "malformed_json", None, None),
    ('{"City": "A", "latitude": 012}', "malformed_json", None, None),
    ('{"City": "A", "latitude": 28.123456789012345678}', None, "A", 28.123456789012345678),
    ('{"City": "A", "meta": {"x": 1, "x": 2}}', None, "A", None),
    ('{"City": {"x": 1, "x": 2}, "latitude": 2}', "bad_field_type", None, 2.0),
    ('{"City": "A"}, {"City": "B"}', "malformed_json", None, None),
    ('{"City": "A"}], [{"City": "B"}', "malformed_json", None, None),
    ('{"City": "A"}, "b": {}', "malformed_json", None, None),
    ('{"City": "A", "x": -NaN}', "malformed_json", None, None),
    ('{"City": "a: NaN, \\"NaN, {", "latitude": NaN, "x": [NaN, {"NaN": NaN}]}', None, 'a: NaN, "NaN, {', None),
    ('{"City": "A", "City": "B"}', None, "B", None),
    (' \n{"City": "A"}\t\n', None, "A", None),
    ('{"City": "A", "latitude": 1,}', "malformed_json", None, None),
    ('"City"', "malformed_json", None, None),
    ("{}", None, None, None),
    ("[1]", "malformed_json", None, None),
]


@pytest.fixture(scope="module")
def landed(spark):
    table = messages([("", "")] * len(CASES)).cast(ARROW_SCHEMA).to_pandas()
    table["value"] = [text.encode() for text, *_ in CASES]
    return spark.createDataFrame(table, "key binary, value binary, topic string, partition int, offset bigint, "
                                        "timestamp timestamp, timestamp_type int")


def test_payload_forms(landed):
    rows = decode_reports(landed).orderBy("offset").collect()
    found = [(text, r["reason"], r["city"], r["latitude"]) for (text, *_), r in zip(CASES, rows)]
    assert found == CASES


def test_both_decoders_take_the_same_payloads(landed):
    good = {r["offset"] for r in decode_reports(landed).where("decodable").collect() if CASES[r["offset"]][0] != "{}"}
    assert {r["offset"] for r in decode_dynamic(landed).collect()} == good


def test_quoted_nan_stays_text(landed):
    rows = {(r["offset"], r["json_key"]): r["json_value"] for r in decode_dynamic(landed).collect()}
    quoted, bare = (next(i for i, case in enumerate(CASES) if case[0].startswith(text))
                    for text in ('{"City": "\\"NaN', '{"City": NaN'))
    assert (rows[quoted, "City"], rows[bare, "City"]) == ('"NaN"', None)


def test_last_of_repeated_keys_wins(spark, landed):
    row = landed.limit(1).drop("value").selectExpr("*", """CAST('{"City": "Delhi", "City": "Pune"}' AS BINARY) AS value""")
    assert [tuple(r)[3:] for r in decode_dynamic(row).collect()] == [("City", "Pune")]
