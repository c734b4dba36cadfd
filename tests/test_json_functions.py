import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkrelay.functions import json as J
from sparkrelay.plans.transform import JsonAppend, apply_transform

# Edge cases of JSON messages; each appends key = 1.5.  None means quarantined.
EDGE_CASES = [
    ('{"a":1,"b":"2","c":true,"d":null}', {"a": 1, "b": "2", "c": True, "d": None, "key": 1.5}),
    ("{}", {"key": 1.5}),
    ('{"key":{"x":1}}', {"key": 1.5}),
    ('{"B":1,"a":2,"Key":3}', {"B": 1, "Key": 3, "a": 2, "key": 1.5}),
    ('{"z":1,"n":{"y":[1,"2"],"x":null}}', {"key": 1.5, "n": {"x": None, "y": [1, "2"]}, "z": 1}),
    ('{"a":1,"a":2}', {"a": 2, "key": 1.5}),
    ('{"i":9007199254740993}', {"i": 9007199254740993, "key": 1.5}),
    ('{"h":"<a>&é"}', {"h": "<a>&é", "key": 1.5}),
    (' \t{"a":1}\r\n', {"a": 1, "key": 1.5}),
    ("{bad", None), ("{'a':1}", None), ('{"a":NaN}', None), ("[1]", None), ("null", None),
    ('{"a":1} x', None), ('{"a":1},0] x', None), ('{"a":1}{"b":2}', None), ('{"a":1,}', None),
    ("", None), ("   ", None), ('"s"', None), ("12", None), ('{"a":"tab\there"}', None),
]


def test_edge_cases(spark):
    df = spark.createDataFrame([(i, s.encode()) for i, (s, _) in enumerate(EDGE_CASES)], "i int, p binary")
    t = apply_transform(df, "p", JsonAppend({"key": "1.5"}), "quarantine")
    got = {r.i: json.loads(r.value) for r in t.delivered.collect()}
    quarantined = {r.i for r in t.quarantined.collect()}
    for i, (_, want) in enumerate(EDGE_CASES):
        if want is None:
            assert i in quarantined and i not in got, EDGE_CASES[i]
        else:
            assert got[i] == want, EDGE_CASES[i]


def test_reasons(spark):
    cases = [(b"", "empty"), (b" \n\t", "empty"), (b"\xff{}", "not_utf8"), (b"[1,2]", "not_object"),
             (b"null", "not_object"), (b'"x"', "not_object"), (b"{'a':1}", "not_json"), (b'{"a":1} x', "not_json"),
             (b'{"a":1}', None)]
    df = spark.createDataFrame(cases, "p binary, want string")
    for r in df.select("want", J.invalid_reason(F.col("p")).alias("got")).collect():
        assert r.got == r.want


def test_normalize_sorts_keys_and_compacts(spark):
    df = spark.createDataFrame([(b'{ "b" : { "d":1, "c":[3, {"z":1,"y":2}] }, "a":1.50 }',)], "p binary")
    out = apply_transform(df, "p", JsonAppend({}), "null_literal").delivered.first().value
    assert out == '{"a":1.5,"b":{"c":[3,{"y":2,"z":1}],"d":1}}'


def test_null_literal_and_forward(spark):
    df = spark.createDataFrame([(b"[1]",), (b'{"a":1}',)], "p binary")
    nl = sorted(r.value for r in apply_transform(df, "p", JsonAppend({}), "null_literal").delivered.collect())
    fw = sorted(r.value for r in apply_transform(df, "p", JsonAppend({}), "forward").delivered.collect())
    assert nl == ['null', '{"a":1}'] and fw == ["", '{"a":1}']


def test_html_escape(spark):
    text = '{"h":"<a>&b\u2028c\u2029"}'
    df = spark.createDataFrame([(text.encode(),)], "p binary")
    out = apply_transform(df, "p", JsonAppend({}, escape_html=True), "quarantine").delivered.first().value
    for ch in ("<", ">", "&", "\u2028", "\u2029"):
        assert ch not in out
    assert json.loads(out) == {"h": "<a>&b\u2028c\u2029"}


def test_computed_field_and_dotted_key(spark):
    df = spark.sql("select cast('{\"a\":1}' as binary) p, timestamp'2024-06-03 04:05:06.12' ts")
    from sparkrelay.functions.timefmt import rfc3339_micros
    out = apply_transform(df, "p", JsonAppend({"received_at": rfc3339_micros(F.col("ts")), "a.b": "1"}),
                          "quarantine").delivered.first().value
    assert json.loads(out) == {"a": 1, "a.b": 1, "received_at": "2024-06-03T04:05:06.120000Z"}


json_scalars = st.one_of(st.none(), st.booleans(), st.integers(-2**63, 2**63 - 1), st.text(max_size=8))
json_objects = st.dictionaries(st.text(min_size=1, max_size=4), json_scalars, max_size=5)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(json_objects, json_objects), min_size=30, max_size=30))
def test_append_equals_dict_update(spark, pairs):
    rows = [(i, json.dumps(a).encode(), json.dumps(b)) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, p binary, f string")
    # One transform per distinct field set keeps the job count small.
    for i, (a, b) in enumerate(pairs):
        fields = {k: json.dumps(v) for k, v in b.items()}
        got = apply_transform(df.filter(F.col("i") == i), "p", JsonAppend(fields), "quarantine").delivered.first()
        assert json.loads(got.value) == {**a, **b}
        if i >= 4:
            break


RARE = [
    '{"a":123456789012345678901234567890123456789012345,"b":[-0.1234567890123456789012345678901234567890123,1e400,1E-999]}',
    '{"a":1234567890.12345678e2,"b":"1e400 and 123456789012345678901234567890123456789012345"}',
    r'{"a":"\ud800","b":"x\udc00y","c":"\ud83d\ude00","d":"\\ud800","e":"\"\ud800\""}',
    '{"\uff21":1,"\U0001f600":2,"\ue000":{"\U0001f600":3,"\uff21":4,"z":5},"a":"\uff21\U0001f600"}',
    r'{"\uff21":1,"\ud83d\ude00":2,"\ud7fb":3}',
    '{"a":1e400,"b\uff21":"\U0001f600","key":1}',
]


def exact(text):
    """A JSON text's value with every number as it is written, and the order of its keys."""
    return json.loads(text, parse_int=lambda x: ("n", x), parse_float=lambda x: ("n", x), object_pairs_hook=lambda pairs: ("o", pairs))


def in_order(value):
    if isinstance(value, tuple) and value[0] == "o":
        return "o", sorted((k, in_order(v)) for k, v in value[1])
    return [in_order(v) for v in value] if isinstance(value, list) else value


def test_values_that_variant_cannot_hold_come_back_as_they_were(spark):
    df = spark.createDataFrame([(i, t.encode("utf-8", "surrogatepass")) for i, t in enumerate(RARE)], "i int, p binary")
    out = {r.i: r.v for r in df.select("i", J.to_text(J.parse_object_bytes(F.col("p"))).alias("v")).collect()}
    for i, text in enumerate(RARE):
        assert exact(out[i]) == in_order(exact(text)), out[i]
    added = J.to_text(J.set_fields(J.parse_object_bytes(F.col("p")), {"\uff21": J.json_literal("7")}))
    again = {r.i: json.loads(r.v) for r in df.select("i", added.alias("v")).collect()}
    assert again[3] == {**json.loads(RARE[3]), "\uff21": 7} and again[4] == {**json.loads(RARE[4]), "\uff21": 7}


def test_rare_numbers_make_nothing_valid(spark):
    digits = "1" * 45
    bad = [f"{{{digits}:1}}", f'{{"a":0{digits}}}', f'{{"a":{digits}.}}', f'{{"a":{digits}.1.2}}', f'{{"a":+{digits}}}', f'{{"a":{digits} {digits}}}',
           f'{{"a":-}}{digits}', f'{{"a":{digits}e}}', f"[{digits}]", digits, f'{{"a":"{digits}}}']
    df = spark.createDataFrame([(t.encode(),) for t in bad], "p binary")
    assert df.filter(J.invalid_reason(F.col("p")).isNull()).collect() == []
