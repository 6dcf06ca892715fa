"""Spark tokenisers and normaliser against a plain-Python statement of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corvid.functions.text import normalize_text
from corvid.operators import text as ops

# Unicode White_Space characters.
WHITE = (" \t\n\x0b\x0c\r\x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
         + "\u2028\u2029\u202f\u205f\u3000")
ALPHABET = "abcXYZ019 \t\r\x0b\x0c\xa0\u2003\u3000.,'\"!_-\xe9\xc9\xfc\xdf\u0130"


def py_normalize(line):
    if line is None:
        return None
    s = line.lower().strip(WHITE)
    return "".join(ch for ch in s if ("a" <= ch <= "z") or ("0" <= ch <= "9") or ch in WHITE)


def py_raw_tokens(line):
    return [] if line is None else re.findall(r"[^ \t\n\x0b\x0c\r]+", line)


def py_norm_tokens(line):
    return [] if line is None else re.findall(r"[a-z0-9]+", py_normalize(line))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=60))
def test_rules_match_python(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id bigint, line string")
    got_norm = {r.line_id: r.t for r in df.select("line_id", normalize_text("line").alias("t")).collect()}
    assert got_norm == {i: py_normalize(x) for i, x in enumerate(lines)}
    raw = sorted(r.word for r in ops.raw_tokens(df).collect())
    assert raw == sorted(t for x in lines for t in py_raw_tokens(x))
    norm = sorted(r.word for r in ops.normalized_tokens(df).collect())
    assert norm == sorted(t for x in lines for t in py_norm_tokens(x))
    pairs = sorted((r.left_word, r.right_word) for r in ops.bigrams(df).collect())
    want = []
    for x in lines:
        t = py_raw_tokens(x)
        want += list(zip(t, t[1:]))
    assert pairs == sorted(want)
