from __future__ import annotations

import sys

from hypothesis import given, settings
from hypothesis import strategies as st

from shopstream.llm.suffix_array import suffix_array


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_equals_sorting(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_takes_no_python_step_per_symbol():
    text, calls = [i * i % 97 for i in range(5_000)], []
    sys.setprofile(lambda *event: calls.append(event[1]))
    try:
        order = suffix_array(text)
    finally:
        sys.setprofile(None)
    assert sorted(order) == list(range(len(text)))
    assert len(calls) < len(text)
