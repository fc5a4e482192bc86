"""Strict JSON records, enrichment joins and their quarantines."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import bag
from rillet.functions.json_record import parse_car_line
from rillet.operators import enrichment
from rillet.plans import queries as q

DIM = [("1", "red"), ("2", "green"), ("3", "blue")]

CASES = [
    ('{"car":"a","attr":1}', ("a", "1")),
    ('{"car":"a","attr":"1"}', ("a", "1")),
    ('{"attr":1}', ("", "1")),
    ('{"CAR":"a","attr":1}', ("", "1")),
    ('{"car":null,"attr":1}', (None, "1")),
    ('{"car":"a"}', ("a", "")),
    ('{"car":"a","attr":9}', ("a", "9")),
    ('{"car":"a","attr":1.0}', ("a", "1.0")),
    ('{"car":"a","attr":1,"attr":2}', ("a", "2")),
    ('  {"car":" a | b ","attr":true}\n', (" a | b ", "true")),
    ('{"car":"a","attr":1} trailing', None),
    ('{"car":"a","attr":1}}', None),
    ("junk", None), ("{'car':'a','attr':1}", None), ("", None), ("[1]", None), ("null", None), (None, None),
    ('{"car"', None), ("car=a;attr=1", None), ('{"car":NaN}', None),
]


def facts_df(spark, lines):
    return spark.createDataFrame(
        [(i, f"f{i % 2}", ln) for i, ln in enumerate(lines)], "fact_id BIGINT, source_file STRING, json_line STRING"
    )


def dim_df(spark, rows=DIM):
    return spark.createDataFrame(rows, "attr_key STRING, attr_value STRING")


def test_parse_cases(spark):
    df = facts_df(spark, [c for c, _ in CASES])
    got = {r.fact_id: r for r in enrichment.json_extract(df).collect()}
    for i, (line, expected) in enumerate(CASES):
        r = got[i]
        if expected is None:
            assert (r.valid, r.car, r.attr) == (False, None, None), line
        else:
            assert (r.valid, r.car, r.attr) == (True, *expected), line
        assert parse_car_line(line) == (expected or (None, None)), line


def test_enrichment_fixture(spark):
    lines = ['{"car":"dodge","attr":1}', '{"car":"ford","attr":2}', '{"car":"chevy","attr":3}', '{"car":"dodge","attr":2}']
    got = Counter(tuple(r) for r in enrichment.json_enrichment(facts_df(spark, lines), dim_df(spark)).collect())
    assert got == Counter([("dodge", "red"), ("ford", "green"), ("chevy", "blue"), ("dodge", "green")])


def test_duplicate_keys_multiply_and_nulls_never_match(spark):
    dim = dim_df(spark, DIM + [("1", "crimson"), (None, "orphan"), ("", "empty")])
    lines = ['{"car":"a","attr":1}', '{"car":"b"}', '{"car":"c","attr":null}', '{"car":"d","attr":"01"}']
    got = Counter(tuple(r) for r in enrichment.json_enrichment(facts_df(spark, lines), dim).collect())
    assert got == Counter([("a", "red"), ("a", "crimson"), ("b", "empty")])
    unmatched = sorted(r.car for r in enrichment.unmatched_facts(facts_df(spark, lines), dim).collect())
    assert unmatched == ["c", "d"]


def brute_force(spark, root):
    facts = spark.read.parquet(f"{root}/car_facts.parquet").collect()
    dim = spark.read.parquet(f"{root}/attr_dim.parquet").collect()
    parsed = [(r.fact_id, r.source_file, r.json_line, r.json_line is not None and parse_car_line(r.json_line)) for r in facts]
    valid = []
    for fid, src, line, p in parsed:
        ok = p is not False and p != (None, None) or (line is not None and _is_object(line))
        if ok:
            valid.append((fid, p[0], p[1]))
    joined = [(fid, car, attr, d.attr_value) for fid, car, attr in valid for d in dim if d.attr_key is not None and attr == d.attr_key]
    return parsed, valid, joined, dim


def _is_object(line):
    import json

    try:
        return isinstance(json.loads(line.strip()), dict)
    except ValueError:
        return False


def test_queries_equal_brute_force_on_odd_rows(spark, odd):
    parsed, valid, joined, dim = brute_force(spark, odd)
    assert bag(q.struct_fields(spark, odd).collect()) == bag(valid)
    assert bag(q.dimension_join(spark, odd).collect()) == bag(joined)
    assert bag(q.json_enrichment(spark, odd).collect()) == bag([(c, v) for _, c, _, v in joined])
    keys = {d.attr_key for d in dim if d.attr_key is not None}
    assert bag(q.unmatched_facts(spark, odd).collect()) == bag([v for v in valid if v[2] not in keys])
    valid_ids = Counter(v[0] for v in valid)
    bad = [(fid, src, line) for fid, src, line, _ in parsed]
    bad_bag = bag(bad) - bag([(fid, src, line) for fid, src, line, _ in parsed if valid_ids.get(fid)])
    assert bag(q.malformed_json_quarantine(spark, odd).collect()) == bad_bag
    assert bag(q.parse_by_row_function(spark, odd).collect()) == bag(
        (r.fact_id, r.car, r.attr) for r in q.json_extract(spark, odd).collect()
    )


def test_attr_value_counts_and_key_profile(spark):
    lines = ['{"car":"a","attr":1}', '{"car":"a","attr":1}', '{"car":"A","attr":1}', '{"attr":2,"car":null,"x":{"car":1}}', "junk"]
    df = facts_df(spark, lines)
    got = {r.attr_value: (r.records, r.distinct_cars) for r in enrichment.attr_value_counts(df, dim_df(spark)).collect()}
    assert got == {"red": (3, 2), "green": (1, 0)}
    prof = {r["keys"]: r.rows for r in enrichment.json_key_profile(df).collect()}
    assert prof == {"attr,car": 3, "attr,car,x": 1, None: 1}


def test_report_lines(spark):
    df = spark.createDataFrame([("dodge", "red"), (None, "blue"), ("x", None)], "car STRING, attr_value STRING")
    got = sorted(r.line for r in enrichment.enrichment_lines(df).collect())
    assert got == ["This  is blue", "This dodge is red", "This x is "]


@pytest.mark.parametrize("number", ["1e2", "1.10", "-0", "0.00001", "12345678901234567890.123456789", "7.0"])
def test_numbers_keep_their_text(spark, number):
    r = enrichment.json_extract(facts_df(spark, [f'{{"car":"a 1.50","attr":{number}}}'])).first()
    assert (r.valid, r.car, r.attr) == (True, "a 1.50", number)


@pytest.mark.parametrize("line", [
    '{"car":"a","attr":1},"k":{}', '{"car":"a","attr":1},"record":{"car":"b","attr":2}', '{1:2}', '{"car":"a"},{"car":"b"}',
])
def test_text_after_the_closing_brace_is_malformed(spark, line):
    assert not enrichment.json_extract(facts_df(spark, [line])).first().valid


def test_join_needs_no_broadcast(spark):
    facts = facts_df(spark, ['{"car":"a","attr":1}', '{"car":"b","attr":9}'])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert [tuple(r) for r in enrichment.json_enrichment(facts, dim_df(spark)).collect()] == [("a", "red")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_row_function_survives_half_a_surrogate_pair():
    assert parse_car_line('{"car":"\\ud83d","attr":1}') == ("?", "1")
