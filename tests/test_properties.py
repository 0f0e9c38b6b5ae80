"""Decoders and token rules against plain-Python models on random, deliberately messy input
(made up for the test)."""

import json

from hypothesis import given, settings, strategies as st

from tallystream.functions.keyed_line import decode_keyed_lines
from tallystream.functions.startup_log import STARTUP_LOG_FIELDS, TEXT_FIELDS, decode_startup_log
from tallystream.functions.tokens import split_tokens

WS = " \t\n\r"


def model_tokens(line):
    """The classic split on single spaces: trailing empty tokens dropped, "" gives [""]."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _reject_constant(name):
    raise ValueError(name)


def model_decode(value):
    """(fields..., ts) for a decodable message, else None."""
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict) or value.strip(WS)[:1] != "{":
        return None
    ts = obj.get("ts")
    if ts is None:
        ts_value = 0
    elif isinstance(ts, bool) or not isinstance(ts, (int, str)):
        return None
    elif isinstance(ts, int):
        ts_value = ts
    elif ts[:1] == "-" and ts[1:].isdigit() and ts[1:].isascii() or ts.isdigit() and ts.isascii():
        ts_value = int(ts)
    else:
        return None
    if not -(2 ** 63) <= ts_value < 2 ** 63:
        return None
    fields = []
    for name in TEXT_FIELDS:
        v = obj.get(name)
        fields.append(None if v is None else v if isinstance(v, str) else str(v))
    return (*fields, ts_value)


texts = st.text(alphabet=st.sampled_from(list("ab AZ\t ​é,\"\\") + ["你", "\U0001f44d"]), max_size=8)
ts_values = st.one_of(
    st.integers(-(2 ** 64), 2 ** 64), st.none(),
    st.sampled_from(["5", "-12", "+5", " 5", "5 ", "1.5", "1e3", "", "soon", "007", "-", "99999999999999999999"]),
    st.floats(allow_nan=False, allow_infinity=False), st.booleans())
records = st.fixed_dictionaries(
    {}, optional={**{name: st.one_of(texts, st.none(), st.integers(-10 ** 6, 10 ** 6)) for name in TEXT_FIELDS},
                  "ts": ts_values, "CH": texts, "extra": st.lists(st.integers(), max_size=3)})


@st.composite
def messages(draw):
    record = draw(records)
    text = json.dumps(record, ensure_ascii=draw(st.booleans()))
    shape = draw(st.sampled_from(["plain", "padded", "truncated", "array", "trailing", "scalar", "null"]))
    if shape == "padded":
        text = draw(st.sampled_from(WS)) + text + draw(st.sampled_from(WS))
    elif shape == "truncated":
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    elif shape == "array":
        text = "[" + text + "]"
    elif shape == "trailing":
        text += draw(st.sampled_from([" x", "}", " x }", '{"ts":2}', ',{"ts":2}', "] }", ',"ch":{}}']))
    elif shape == "scalar":
        text = json.dumps(draw(texts))
    elif shape == "null":
        text = None
    return text


@settings(max_examples=6, deadline=None, derandomize=True)
@given(st.lists(messages(), min_size=20, max_size=60))
def test_decoder_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    rows = decode_startup_log(df, keep=["i"]).orderBy("i").collect()
    for value, row in zip(values, rows):
        got = tuple(row[name] for name in STARTUP_LOG_FIELDS) if row["decoded"] else None
        assert got == model_decode(value), value


lines = st.text(alphabet=st.sampled_from(list("ab 0123456789-+.\t\r xé")), max_size=14)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(st.lists(lines, min_size=20, max_size=60))
def test_tokens_and_keyed_lines_match_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, value string")
    rows = decode_keyed_lines(df.withColumn("tokens", split_tokens("value")), keep=["i", "tokens"]).orderBy("i").collect()
    for value, row in zip(values, rows):
        toks = model_tokens(value)
        assert row["tokens"] == toks, value
        second = toks[1] if len(toks) >= 2 else ""
        body = second[1:] if second[:1] in "+-" else second
        valid = body.isdigit() and body.isascii() and -(2 ** 63) <= int(second) < 2 ** 63 if body else False
        assert row["valid"] == valid, value
        if valid:
            assert (row["key"], row["ts"], row["n"]) == (toks[0], int(second), 1)
