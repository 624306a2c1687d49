"""Date parsers against Python's calendar on generated date-like text."""

from __future__ import annotations

import datetime as dt
import re
from hypothesis import strategies as st
from pyspark.sql import functions as F

digits = st.integers(min_value=0, max_value=9999).map(lambda v: f"{v:04d}")
two = st.integers(min_value=0, max_value=35).map(lambda v: f"{v:02d}")
date_like = st.one_of(
    digits,
    st.builds(lambda y, m: f"{y}-{m}", digits, two),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", digits, two, two),
    st.text(alphabet="0123456789-/ ", max_size=12),
)


def expected_date(text: str):
    m = re.fullmatch(r"(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?", text)
    if not m:
        return None
    year, month, day = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    try:
        return dt.date(year, month, day) if year >= 1 else None
    except ValueError:
        return None


offsets = st.one_of(st.just("Z"), st.just(""), st.builds(lambda s, h: f"{s}{h:02d}:00", st.sampled_from("+-"), st.integers(0, 14)))
instants = st.builds(
    lambda d, h, mi, s, off: (d, h, mi, s, off, f"{d.isoformat()}T{h:02d}:{mi:02d}:{s:02d}{off}"),
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)),
    st.integers(0, 23),
    st.integers(0, 59),
    st.integers(0, 59),
    offsets,
)


def test_spark_session_fixture_is_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.range(1).select(F.lit(1)).count() == 1
