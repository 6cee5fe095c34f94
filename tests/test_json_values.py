"""What counts as one whole JSON object."""

from __future__ import annotations

import hashlib

from shopstream.functions.jsonvalues import with_parsed

ACCEPTED = ['{"a":1}', ' \t{"a":{"b":[1,2]}}\n', "{}", '{"a":"]"}', '{"a":1,"a":2}']
REJECTED = [None, "", "null", "[]", "7", '{"a":1}}', '{"a":1},9', '{"a":1},11]', '{"a":1} {"b":2}', '{"a":1}]', '{"a":1', '"{}"',
            '{"a":1},"' + hashlib.sha256(b'{"a":1}').hexdigest() + '"]']


def test_only_whole_objects_are_parsed(spark):
    rows = spark.createDataFrame([(t,) for t in ACCEPTED + REJECTED], "value string")
    found = [r.value for r in with_parsed(rows, "value").where("_v is not null").collect()]
    assert sorted(found) == sorted(ACCEPTED)
