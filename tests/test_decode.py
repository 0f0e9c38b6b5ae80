"""Decoding of start-up messages: exact field names, ts rules, rejects."""

import json

from tallystream.functions.startup_log import decode_startup_log, render_startup_log

# Every message below is made up for the test, some deliberately malformed.


def decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    return decode_startup_log(df, keep=["i"]).orderBy("i").collect()


def test_irregular_messages(spark):
    messages = ['{"ch":"a","ts":5}', '{"ch":"a"}', '{"ch":"a","ts":"5"}',
                '{"uid":7,"ts":5,"extra":1}', '{"ch":"a","ts":"soon"}', '{bad', ""]
    want = [(None, "a", 5), (None, "a", 0), (None, "a", 5), ("7", None, 5), None, None, None]
    rows = decode(spark, messages)
    got = [(r["uid"], r["ch"], r["ts"]) if r["decoded"] else None for r in rows]
    assert got == want


def test_structure_and_ts_edge_cases(spark):
    cases = {
        ' {"ts":5}\n': 5,
        '\t{"ts":-12}\r\n': -12,
        '{"ts":"-0012"}': -12,
        '{"ts":null}': 0,
        '{"Ts":99,"CH":"x"}': 0,
        '{"ts":"+5"}': None,
        '{"ts":"5\\n"}': None,
        '{"ts":1.5}': None,
        '{"ts":1.7e12}': None,
        '{"ts":""}': None,
        '{"ts":true}': None,
        '{"ts":{"a":1}}': None,
        '{"ts":12345678901234567890}': None,
        '[{"ts":5}]': None,
        'null': None,
        '"text"': None,
        '{"ts":5} trailing': None,
        '{"ts":5} trailing }': None,
        '{"ts":5}{"ts":6}': None,
        '{"ts":5},{"ts":6}': None,
        "{'ts':5}": None,
        '{"ts":NaN}': None,
        '{"mid":"b4b2","uid":null,"a': None,
    }
    rows = decode(spark, list(cases))
    for (value, want), row in zip(cases.items(), rows):
        got = row["ts"] if row["decoded"] else None
        assert got == want, value


def test_null_value_is_rejected(spark):
    df = spark.createDataFrame([(1, None)], "i int, value string")
    assert decode_startup_log(df).first()["decoded"] is False


def test_text_fields_keep_case_space_and_escapes(spark):
    value = json.dumps({"mid": "m", "uid": 90000000, "ch": " AppStore​", "area": "Bö",
                        "ext": {"ok": True}, "trace": "x" * 5000, "ts": 1})
    escaped = '{"ch":"\\u00e9t\\u00e9","ts":2}'
    rows = decode(spark, [value, escaped])
    assert rows[0]["uid"] == "90000000"
    assert rows[0]["ch"] == " AppStore​"
    assert rows[0]["area"] == "Bö"
    assert rows[1]["ch"] == "été"


def test_render_writes_null_and_no_quotes(spark):
    value = json.dumps({"mid": "m2", "uid": "u2", "area": "south", "ch": "web", "ts": 2000})
    df = spark.createDataFrame([(value,)], "value string")
    out = decode_startup_log(df).select(render_startup_log().alias("v")).first()["v"]
    assert out == "StartUpLog(m2,u2,null,south,null,web,null,null,null,null,null,2000)"


def test_numbers_keep_their_text(spark):
    cases = {
        '{"vs":1.10}': "1.10", '{"vs":1e5}': "1e5", '{"vs": -1.50E+3 }': "-1.50E+3", '{"vs":-0}': "-0", '{"vs":7}': "7", '{"vs":0.0,"ts":5}': "0.0",
        '{"vs":123456789012345678901234567890}': "123456789012345678901234567890",
        '{"ext":{"vs":2.50},"vs":"a \\"1.10\\" \\\\","x":[1.0]}': 'a "1.10" \\', '{"x":"\\\\","vs":1.10}': "1.10", '{"x":1.10}': None,
        '{"vs":1.}': None, '{"vs":01.5}': None, '{"vs":"1.10"}': "1.10", '{"vs":"\\u0031.10","x":2.50}': "1.10"}
    rows = decode(spark, list(cases))
    assert [r["vs"] for r in rows] == list(cases.values())
    assert [r["decoded"] for r in rows] == [c not in ('{"vs":1.}', '{"vs":01.5}') for c in cases]
