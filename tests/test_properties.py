"""Expressions against plain-Python versions on generated batches (one Spark job per batch)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerolake.functions import clean_station_name, hhmm_to_minutes, rollover_diff

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def python_title(text: str) -> str:
    out, previous_letter = [], False
    for ch in text.lower():
        out.append(ch.upper() if ch.isalpha() and not previous_letter else ch)
        previous_letter = ch.isalpha()
    return "".join(out)


def python_clean(name):
    if name is None:
        return None
    return python_title(name.split(" AIRPORT", 1)[0])


# Cased letters only (Latin with accents), punctuation, digits and spaces, like station names.
NAME_CHARS = st.sampled_from(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcxyzÉÀÜçñ' -./,0123456789"))
NAMES = st.one_of(st.none(), st.text(NAME_CHARS, max_size=24), st.text(NAME_CHARS, max_size=10).map(lambda s: s + " AIRPORT, XX US"))


@SETTINGS
@given(st.lists(NAMES, min_size=1, max_size=40))
def test_station_name_cleaning_matches_python(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = [r[0] for r in df.orderBy("i").select(clean_station_name("n")).collect()]
    assert got == [python_clean(n) for n in names]


VALID_CLOCKS = st.integers(0, 23).flatmap(lambda h: st.integers(0, 59).map(lambda m: float(h * 100 + m))) | st.just(2400.0)


def python_minutes(v, keep):
    if v is None:
        return None
    if v == 2400:
        return 0
    if v < 100 and not keep:
        return None
    return int(v // 100) * 60 + int(v % 100)


@SETTINGS
@given(st.lists(st.one_of(st.none(), VALID_CLOCKS), min_size=1, max_size=60))
def test_clock_conversion_matches_python(spark, clocks):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(clocks)], "i int, v double")
    rows = df.orderBy("i").select(hhmm_to_minutes("v"), hhmm_to_minutes("v", keep_midnight_hour=True)).collect()
    assert [tuple(r) for r in rows] == [(python_minutes(v, False), python_minutes(v, True)) for v in clocks]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1439), st.integers(0, 1439)), min_size=1, max_size=60))
def test_rollover_matches_python(spark, pairs):
    df = spark.createDataFrame([(i, a, s) for i, (a, s) in enumerate(pairs)], "i int, a int, s int")
    got = [r[0] for r in df.orderBy("i").select(rollover_diff("a", "s")).collect()]
    expected = [((a - s + 720) % 1440) - 720 for a, s in pairs]
    assert got == expected
    assert all(-720 <= d < 720 for d in got)
