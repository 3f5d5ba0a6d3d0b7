"""Typed tags parse exactly the well-formed strings, even where Spark's casts are more lenient."""

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import create_df
from tracklake.functions.tags import tag_value

NUMBERS = st.one_of(
    st.integers(),
    st.builds(
        int.__add__,
        st.sampled_from([2**31, -(2**31), 2**63, -(2**63)]),
        st.integers(-1, 1),
    ),
)
TIMES = st.datetimes().map(lambda ts: ts.replace(microsecond=0))


@st.composite
def texts(draw, values):
    """Draw a value as a string, deliberately corrupting it half of the time."""
    text = str(draw(values))
    pos = draw(st.integers(0, len(text)))
    noise = draw(st.sampled_from([*"0069 +-.:TZe\n\x7f٣", ""]))
    return draw(
        st.sampled_from([text, text[:pos] + noise + text[pos + draw(st.booleans()) :]])
    )


def _read(reader, text):
    try:
        return reader(text)
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("column", "values", "reader"),
    [
        ("bpm", NUMBERS, brute_force.integer),
        ("total_time", NUMBERS, lambda text: brute_force.integer(text, bits=64)),
        ("date_added", TIMES, brute_force.instant),
    ],
    ids=["32 bits", "64 bits", "time"],
)
@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(data=st.data())
def test_tag_value_parses_only_well_formed_strings(spark, column, values, reader, data):
    inputs = data.draw(st.lists(texts(values), min_size=60, max_size=60))
    df = create_df(spark, f"{column} string", zip(inputs)).select(
        tag_value(column).alias("value")
    )
    assert df.toArrow()["value"].to_pylist() == [_read(reader, text) for text in inputs]
