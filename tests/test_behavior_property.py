"""Behaviour-line validation and positional parsing agree with a plain-Python
reading on generated lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglens.operators.parse import parse_behavior_log, split_valid_lines
from loglens.session import configure

PREFIX = re.compile(r'^\S+ - - \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] '
                    r'"\w+\s+\S+\s+HTTP[^"]*" (\d{3}) (\d+)', re.ASCII)

# Generated, made-up behaviour lines with valid and broken prefixes and tails.
prefixes = st.sampled_from([
    '10.1.0.1 - - [05/Mar/2026:09:04:01 +0800] "GET /a HTTP/1.1" 200 120',
    '10.1.0.2 - - [31/Feb/2026:09:04:01 +0000] "POST /order/submit HTTP/1.1" 404 9000',
    '10.1.0.3 - ops7 [05/Mar/2026:09:04:01 +0800] "GET /a HTTP/1.1" 200 120',
    '10.1.0.4 - - [05/Mar/2026:09:04:01 +0800] "GET /a HTTP/1.1" 000 120',
    '10.1.0.5 - - [05/Mar/2026:09:04:01 +0800] "GET /a HTTP/1.1" 200 -',
    '10.1.0.6 - - [05/Mar/2026:09:04:01 +0800] "-" 400 0',
    '10.1.0.7 - - [05/Mar/2026:09:04:01 +0800] "get  /register  HTTP/1.1" 503 77',
])
words = st.sampled_from(["mid_1", "user_2", "order", "ORDER", "other", "reg", "online", "Online", "warn",
                         "广东省", "深圳市", "Sichuan", "Chengdu", "x"])
seps = st.sampled_from([" ", "  ", "\t"])
ends = st.sampled_from(["", "\n", "\r\n", " ", " \r\n"])


@st.composite
def lines(draw):
    if draw(st.integers(0, 11)) == 0:
        return draw(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=30))
    tail = draw(st.lists(words, max_size=8))
    text = draw(prefixes)
    for w in tail:
        text += draw(seps) + w
    return text + draw(ends)


def expected(value):
    line = re.sub(r"\s+$", "", value, flags=re.ASCII)
    m = PREFIX.match(line)
    if not m or m.group(1) == "000":
        return None
    fields = line[m.end():].split()
    fields += [None] * 6
    return int(m.group(2)), fields[0], fields[1], fields[2], fields[3], fields[4], fields[5]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(lines(), min_size=50, max_size=150))
def test_behavior_parse_matches_plain_reading(spark, generated):
    configure(spark)
    rows = [(0, i, bytearray(v.encode())) for i, v in enumerate(generated)]
    records = spark.createDataFrame(rows, "partition int, offset long, value binary")
    valid = {r.offset: r.valid for r in split_valid_lines(records).collect()}
    parsed = {r.offset: (r.content_size, r.mid_id, r.user_id, r.user_event, r.device_status, r.province, r.city)
              for r in parse_behavior_log(records).collect()}
    for i, value in enumerate(generated):
        want = expected(value)
        assert valid[i] == (want is not None), value
        if want is not None:
            assert parsed[i] == want, value
