"""Decoding and tokenising edge vectors of the connector's text rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.functions.text import decode_int, decode_text, encode_text, split_single_space, split_space_runs

DECODE = [
    (b"caf\xc3\xa9", "café"),
    (b"", ""),
    (b"a\xffb", "a�b"),
    (b"\xe2\x82", "�"),
    (b"\xff\xfe", "��"),
    (b"\xf0\x9f\x98", "�"),
    (b"tab\there\nline", "tab\there\nline"),
]


def test_decode_text_replaces_maximal_invalid_subsequences(spark):
    df = spark.createDataFrame([(b,) for b, _ in DECODE], "b binary")
    got = [r[0] for r in df.select(decode_text("b")).collect()]
    assert got == [t for _, t in DECODE]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=20))
def test_decode_text_agrees_with_python_replacement(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "b binary")
    got = [r[0] for r in df.select(decode_text("b")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in bodies]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=15), min_size=1, max_size=20))
def test_decode_inverts_encode(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decode_text(encode_text("t"))).collect()]
    assert got == texts


INTS = [("42", 42), ("+7", 7), ("-0", 0), ("007", 7), ("2147483647", 2147483647), ("-2147483648", -2147483648),
        ("", None), (" 42", None), ("42\n", None), ("1.5", None), ("1e3", None), ("1_000", None),
        ("0x1F", None), ("2147483648", None), ("abc", None), ("+", None), ("٤٢", None)]


def test_decode_int_accepts_only_whole_ascii_decimals(spark):
    df = spark.createDataFrame([(t.encode(),) for t, _ in INTS], "b binary")
    got = [r[0] for r in df.select(decode_int("b")).collect()]
    assert got == [v for _, v in INTS]


SPLITS = [
    ("a   b", ["a", "b"], ["a", "", "", "b"]),
    (" a b", ["", "a", "b"], ["", "a", "b"]),
    ("a b ", ["a", "b"], ["a", "b"]),
    ("", [""], [""]),
    ("   ", [], []),
    ("a\tb", ["a\tb"], ["a\tb"]),
    ("a \n", ["a", "\n"], ["a", "\n"]),
    ("x y", ["x y"], ["x y"]),
]


def test_split_rules_follow_java_string_split(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in SPLITS], "t string")
    got = df.select(split_space_runs("t").alias("a"), split_single_space("t").alias("b")).collect()
    assert [r["a"] for r in got] == [a for _, a, _ in SPLITS]
    assert [r["b"] for r in got] == [b for _, _, b in SPLITS]


def _java_split(text: str, sep: str) -> list[str]:
    import re
    parts = re.split(sep, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if text else [""]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\n", max_size=10), min_size=1, max_size=20))
def test_split_matches_a_brute_force_java_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(split_space_runs("t").alias("a"), split_single_space("t").alias("b")).collect()
    assert [r["a"] for r in got] == [_java_split(t, "[ ]+") for t in texts]
    assert [r["b"] for r in got] == [_java_split(t, " ") for t in texts]


def test_decode_text_in_other_charsets(spark):
    df = spark.createDataFrame([("café".encode("latin-1"), "é€".encode("utf-16-le"))], "a binary, b binary")
    got = df.select(decode_text("a", "ISO-8859-1"), decode_text("b", "UTF-16LE")).head()
    assert tuple(got) == ("café", "é€")
