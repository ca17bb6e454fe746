"""All credentials in this file are made up for the tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from barwise.llm import secrets
from barwise.llm.runtime import ready

BASE = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def plain_search(text):
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(BASE.items()):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scanned(text):
    return [s for s in secrets.scanner(secrets.RULES).spans(text) if s[0] in BASE]


PARTS = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abc", "abcdef12", "AKIA", "A1B2",
         "Z" * 15, "0123456789abcdef", "f" * 9, "é", "漢", "\n", "-", ".", "x", "K", "ſecret"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
def test_scan_equals_a_search_per_rule(text):
    assert scanned(text) == plain_search(text)


def test_added_rules():
    text = "é -----BEGIN RSA PRIVATE KEY----- x eyJhbGci.eyJzdWIi.c2ln-_ -----BEGIN PRIVATE KEY-----"
    assert [text[s:e] for _, s, e in secrets.scanner(secrets.RULES).spans(text)] == [
        "-----BEGIN RSA PRIVATE KEY-----", "eyJhbGci.eyJzdWIi.c2ln-_", "-----BEGIN PRIVATE KEY-----"]


def test_columns(spark):
    texts = [None, "", "nothing here", "é token=abcdef123 and AKIA" + "B" * 16, "x" * 200_000 + " secret: 'hunter22' " + "a1" * 20]
    df = ready(spark).createDataFrame([(t, 1) for t in texts], "text string, found int")
    rows = df.select(secrets.secret_spans("text").alias("s"), secrets.without_secrets("text").alias("clean")).collect()
    assert [[(s.kind, s.start, s.end) for s in r.s] for r in rows] == [plain_search(t or "") for t in texts]
    assert [r.clean for r in rows[:4]] == [None, "", "nothing here", "é [assign] and [access]"]
    assert rows[4].clean.endswith("x [assign]' [hex]")
