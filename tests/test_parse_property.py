"""Access-line parsing agrees with a plain-Python reading on generated dirty lines."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglens.operators.parse import parse_access_log
from loglens.session import configure

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
INT32 = 2**31 - 1
INT64 = 2**63 - 1

# Generated, made-up log lines: real-looking fields mixed with broken ones.
hosts = st.sampled_from(["10.0.0.1", "fd00::1", "crawler-01.search.example", "h.example", ""])
users = st.sampled_from(["- -", "- ops7", "kiosk -", "-"])
days = st.sampled_from(["05", "31", "29", "00", "5"])
months = st.sampled_from(["Mar", "Feb", "mar", "FEB", "Xyz", "Ma"])
years = st.sampled_from(["2026", "2024", "20"])
clocks = st.sampled_from(["09:04:01", "23:59:59", "24:00:00", "9:4:1"])
zones = st.sampled_from(["+0800", "-0400", "+0000", "0800", ""])
requests = st.sampled_from(['"GET /a HTTP/1.1"', '"get /About?x=1 HTTP/1.0"', '"-"', '"POST /x y HTTP/1.1"',
                            '"G', '"GET /b HTT', '"OPTIONS /c HTTP/2.0"', '"GET  /d  HTTP/1.1"', ""])
statuses = st.sampled_from(["200", "000", "404", "2x0", "-", "99999999999", ""])
sizes = st.sampled_from(["100", "-", "0", "99999999999999999999", "12a", ""])
tails = st.sampled_from(["", " ", "\t", "  ", ' "', " extra"])


@st.composite
def lines(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=40))
    time_part = f"[{draw(days)}/{draw(months)}/{draw(years)}:{draw(clocks)} {draw(zones)}]"
    parts = [draw(hosts), draw(users), time_part, draw(requests), draw(statuses), draw(sizes)]
    return " ".join(parts) + draw(tails)


def _int(token, limit):
    if token is None or not re.fullmatch(r"[+-]?[0-9]+", token):
        return None
    value = int(token)
    return value if -limit - 1 <= value <= limit else None


def expected(value):
    line = value.strip(" \t\n\r\x0b\x0c")
    tokens = line.split()
    host = tokens[0] if len(tokens) >= 2 else None
    m = re.search(r"\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) [+-]\d{4}\]", line)
    event_time = None
    if m and m.group(2).lower() in MONTHS:
        try:
            event_time = dt.datetime(int(m.group(3)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(1)),
                                     int(m.group(4)), int(m.group(5)), int(m.group(6)))
        except ValueError:
            event_time = None
    m = re.search(r'"\w+\s+(\S+)\s+HTTP[^"]*"', line)
    path = m.group(1) if m else None
    status = None
    for i in range(len(line) - 1, -1, -1):
        if line[i] == '"' and i + 1 < len(line) and line[i + 1].isspace():
            rest = line[i + 1:].split()
            status = _int(rest[0], INT32) if rest else None
            break
    last = tokens[-1] if tokens else None
    size = _int(last, INT64) if last is not None and last.isdigit() else None
    return host, event_time, path, status, size


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(lines(), min_size=50, max_size=150))
def test_parse_matches_plain_reading(spark, generated):
    configure(spark)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(generated)], "line_no long, value string")
    got = {r.line_no: (r.host, r.event_time, r.path, r.status, r.content_size)
           for r in parse_access_log(df, keep=("line_no",)).collect()}
    for i, value in enumerate(generated):
        assert got[i] == expected(value), value
