"""Odd uploads, requests and class sizes whose right reading is worked out by hand."""

from __future__ import annotations

import pytest
from cartwise.operators.features import whatif_features
from cartwise.operators.sampling import largest_remainder_quotas


def test_remainder_ties_go_to_the_smaller_label():
    assert largest_remainder_quotas({0: 301, 1: 1001}, 0.4) == {0: 121, 1: 400}


@pytest.mark.parametrize("payload, valid, value", [
    ('{"spend_recent_30": "12.5"}', True, 12.5), ('{"spend_recent_30": "12d"}', True, 0.0),
    ('{"spend_recent_30": "NaN"}', True, 0.0), ('{"spend_recent_30": "Infinity"}', True, 0.0), ("{}", True, 0.0),
    ("{'spend_recent_30': 1}", False, None), ('{"spend_recent_30": NaN}', False, None), ('{"a": 1} more', False, None),
    ("[1]", False, None), (None, False, None)])
def test_requests_must_be_json_objects_with_numbers(spark, payload, valid, value):
    requests = spark.createDataFrame([(1, payload)], "request_id long, payload string")
    row = whatif_features(requests).first()
    assert (bool(row.valid), row.spend_recent_30) == (valid, value)
