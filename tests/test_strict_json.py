"""What decoders take for a JSON object, and for a text field."""

import pytest

from corescope.sources import feed as fd

RECORD = "topic string, partition int, offset long, timestamp timestamp, key string, value string"


def outcomes(spark, topic, route, values):
    """Made-up payloads through the decoder of a route and through the accounting of all routes."""
    rows = [(topic, 0, i, None, None, v) for i, v in enumerate(values)]
    feed = spark.createDataFrame(rows, RECORD)
    one = [tuple(r) for r in fd.decode_route(feed, route).orderBy("offset").select("outcome", "reason").collect()]
    assert one == [tuple(r) for r in fd.route_outcomes(feed).orderBy("offset").select("outcome", "reason").collect()]
    return one


NOT_OBJECT, INVALID, WRITTEN = ("rejected", "not_object"), ("rejected", "invalid_field"), ("written", None)


@pytest.mark.parametrize("value", [
    '{"imsi":"a"}{"imsi":"b"}', '{"imsi":"a"} {', '{"imsi":"a"} junk}', "{'imsi':'a'}", '{"imsi":"a"},{"imsi":"b"}', '{"imsi":"a"}],[{"imsi":"b"}',
    '{"imsi":"a"},{}],{}', '[{"imsi":"a"}]', '"{}"', "null", "", " ", "7", '{"imsi":"a"', None,
])
def test_not_one_object(spark, value):
    assert outcomes(spark, "ue-sessions", "sessions", [value]) == [NOT_OBJECT]


def test_objects(spark):
    values = ["{}", ' \n{"imsi":"}]{"}\t', '{"imsi":"a","imsi":"b"}', '{"more":[{"x":[1]}],"imsi":"a"}', '{"response_time":"slow"}']
    assert outcomes(spark, "ue-sessions", "sessions", values) == [WRITTEN] * 4 + [INVALID]


def test_log_must_be_text(spark):
    values = ['{"log":"x"}', '{"log":"x"} junk}', '{"meta":{"log":"x"},"log":5}', '{"log":{"log":"x"}}', '{"log":null}', "{}", '{"log":"{\\"log\\":5}"}']
    assert outcomes(spark, "nf-logs", "logs", values) == [WRITTEN, NOT_OBJECT, *[INVALID] * 4, WRITTEN]


def test_flow_addresses_must_be_text(spark):
    flow = '{"8":%s,"12":"10.0.0.2","7":80,"11":4000,"1":10,"22":1,"21":2,"4":6}'
    assert outcomes(spark, "ip-flows", "flows", [flow % '"10.0.0.1"', flow % "10", flow % '{"8":"10.0.0.1"}']) == [WRITTEN, INVALID, INVALID]
