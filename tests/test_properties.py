"""Property tests: the value and time rules agree with their plain-Python statements on random text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import numeric, reading_time
from sensorlake.functions import numeric_value
from sensorlake.functions import reading_time as reading_time_col

NUMBER_TEXT = st.text(alphabet=" +-.0123456789eE,xnaNtrue", max_size=12)


def _two_digits(low, high):
    """Mostly in [low, high], sometimes any two digits (impossible months, days, hours)."""
    valid = st.integers(low, high).map(lambda v: f"{v:02d}")
    anything = st.text(alphabet="0123456789", min_size=2, max_size=2)
    return st.one_of(valid, valid, valid, anything)


def _date_times():
    # Years where Python's datetime can also shift by an offset without overflowing.
    year = st.integers(1000, 9998).map(lambda v: f"{v:04d}")
    zone = st.sampled_from(["", "Z", "+00:00", "-03:00", "+05:30", "+0300", "z", " UTC"])
    fraction = st.sampled_from(["", ".1", ".123", ".123456", ".1234567", "."])
    sep = st.sampled_from(["T", "T", " ", "t", "_"])
    return st.builds(
        lambda y, mo, d, s, h, mi, se, fr, z: f"{y}-{mo}-{d}{s}{h}:{mi}:{se}{fr}{z}",
        year, _two_digits(1, 12), _two_digits(1, 31), sep, _two_digits(0, 23), _two_digits(0, 59),
        _two_digits(0, 59), fraction, zone,
    )


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NUMBER_TEXT, min_size=50, max_size=200))
def test_numeric_value_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [r[0] for r in df.select(numeric_value("value")).collect()]
    assert got == [numeric(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_date_times(), min_size=50, max_size=200))
def test_reading_time_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(reading_time_col("t")).collect()]
    assert got == [reading_time(t) for t in texts]
