"""What JSON messages hold at every depth, and erasing messages by it."""

import json
from decimal import Decimal

import pytest

from sparkrelay.functions.json_walk import Number, type_name, values
from sparkrelay.jobs import kinesis
from sparkrelay.plans.erasure import erase_accounts


@pytest.mark.parametrize("text, whole", [
    ("1", 1), ("-0", 1), ("1.0", 1), ("1e3", 1), ("1.5", 0), ("1.5e1", 1), ("100e-2", 1), ("10e-2", 0), ("0.0e-9", 1), ("0.5e+1", 1),
    ("1E-1", 0), ("1.25e1", 0), ("1e" + "9" * 5000, 1), ("1.5e" + "0" * 50 + "1", 1), ("1e-" + "9" * 5000, 0)])
def test_whole_numbers_however_spelled(text, whole):
    assert Number(text).is_whole() == bool(whole)


def test_paths_and_types():
    found = {(p, type_name(v)) for p, v in values('{"a/b":[1,{"x":null}],"~":{},"k":1,"k":"2"}')}
    assert found == {("/a~1b", "array"), ("/a~1b/~*", "integer"), ("/a~1b/~*", "object"), ("/a~1b/~*/x", "null"),
                     ("/~0", "object"), ("/k", "string")}


def _kind(v):
    if isinstance(v, Decimal):
        return "integer" if v == v.to_integral_value() else "fraction"
    return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}[type(v)]


def _below(v, path):
    steps = v.items() if isinstance(v, dict) else [(None, x) for x in v] if isinstance(v, list) else []
    for k, x in steps:
        p = path + "/" + ("~*" if k is None else k.replace("~", "~0").replace("/", "~1"))
        yield p, _kind(x)
        yield from _below(x, p)


def _reject(name):
    raise ValueError(name)


def _archived(spark, root):
    """Lines of each object that an archive lists."""
    return {(r.shard_id, r.segment_id): open(f"{root}/objects/{r.object}", "rb").read().splitlines(keepends=True)
            for r in spark.read.parquet(f"{root}/manifest").collect()}


def test_erased_accounts_are_in_no_message(spark, sf01, tmp_path):
    report = kinesis.archive_erase_accounts(spark, sf01, str(tmp_path)).collect()
    keys = {r[0] for r in spark.read.parquet(f"{sf01}/kinesis_records.parquet")
            .filter("stream_name = 'audit-trail' and partition_key like '%3'").select("partition_key").collect()}

    def holds(v):
        return v in keys if isinstance(v, str) else any(map(holds, v.values() if isinstance(v, dict) else v)) if isinstance(v, (dict, list)) else False

    before, after = _archived(spark, f"{tmp_path}/archive"), _archived(spark, f"{tmp_path}/cleaned")
    stay = {k: [line for line in lines if not holds(json.loads(line))] for k, lines in before.items()}
    assert after == {k: lines for k, lines in stay.items() if lines}
    outcome = {k: "kept" if lines == before[k] else "rewritten" if lines else "removed" for k, lines in stay.items()}
    assert sorted(map(tuple, report)) == sorted((*k, len(before[k]), len(before[k]) - len(stay[k]), outcome[k]) for k in before)
    assert {"kept", "rewritten"} <= set(outcome.values())
    accounts = spark.createDataFrame([(k,) for k in keys], "account string")
    again = erase_accounts(spark, f"{tmp_path}/cleaned", accounts, f"{tmp_path}/again")
    assert {r.outcome for r in again.collect()} == {"kept"}
