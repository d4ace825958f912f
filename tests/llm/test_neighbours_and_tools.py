"""Nearest vectors against brute force; tool calls linked, ordered and checked by hand."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from bladewear.llm.neighbours import MultiIndex, fit_codebooks, nearest
from bladewear.llm.tool_chats import link_tool_calls, schema_problem


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 6)).astype(np.float32)
    vectors[100:160] = vectors[0]  # copies tie, the smaller identifiers win
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1050, [0.0] * 6), (1100, [float("nan")] * 6), (1150, [None] * 6), (1200, [1.0, 2.0]), (1250, [])]
    got = {}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, share=1.0).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    for q in range(0, 600, 50):
        order = np.lexsort((np.arange(600), -np.round((unit * unit[q]).sum(axis=1), 12)))
        assert [got[q][k] for k in range(1, 6)] == [i for i in order if i != q][:5]
    assert set(got) == set(range(0, 600, 50))
    assert not nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).collect()


def test_walks_leave_out_entries_and_still_find_most_neighbours(spark):
    """Directions without clusters are the hardest case; with clusters, little of the index is seen."""
    rng = np.random.default_rng(4)
    for spread, most_seen in ((1e9, 0.75), (0.2, 0.3)):
        vectors = (rng.normal(size=(40, 32))[rng.integers(0, 40, 6000)] + spread * rng.normal(size=(6000, 32)))
        frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
        index = MultiIndex(np.arange(6000), vectors, fit_codebooks(frame, 6000))
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        hits, seen = 0, 0
        for q in range(0, 6000, 50):
            found, ranked = index.search(q, unit[q], 5)
            scores = unit @ unit[q]
            scores[q] = -2
            hits, seen = hits + len({i for i, _ in found} & set(np.argsort(-scores)[:5].tolist())), seen + ranked
        assert hits >= 0.93 * 5 * 120 and seen <= most_seen * 6000 * 120, (hits / 600, seen / 720_000)


def test_tool_calls_follow_what_they_depend_on(spark):
    # These chat turns are made up for the test.
    call = lambda i, arguments, name="add": {"id": i, "name": name, "arguments": json.dumps(arguments)}
    calls = [call("late", {"x": {"result_of": "early"}}), call("early", {"x": 1}), call("bad", {"x": "one"}), call("open", {"x": 2}),
             call("round", {"x": {"result_of": "round"}}), call("other", {}, "unknown")]
    turns = [("c", 0, "user", "hi"), ("c", 1, "assistant", json.dumps({"content": "sum", "tool_calls": calls})), ("c", 9, "user", None)]
    turns += [("c", 2 + k, "tool", json.dumps({"tool_call_id": i, "content": "3"})) for k, i in enumerate(["late", "early", "bad", "round", "other", "stray"])]
    schemas = {"add": {"required": ["x"], "properties": {"x": {"type": "integer"}}}}
    chats = spark.createDataFrame(turns, "conv_id string, turn long, role string, text string")
    rows = sorted(link_tool_calls(chats, schemas).collect(), key=lambda r: (r.turn, r.step, r.call, r.part))
    said = [(r.role, json.loads(r.message).get("id")) for r in rows]
    assert said.index(("result", "early")) < said.index(("call", "late")) < said.index(("result", "late"))
    problems = {(r.role, json.loads(r.message).get("id")): r.problem for r in rows if r.problem}
    assert problems == {("call", "bad"): "x is not of type integer", ("call", "open"): "no result", ("result", "stray"): "no call",
                        ("call", "round"): "depends on a circle or an unknown call", ("call", "other"): "unknown tool"}
    assert rows[0].message == '{"content":"hi","role":"user"}' and rows[-1].message == '{"content":"","role":"user"}'
    assert not link_tool_calls(chats.limit(0), schemas).collect()


PLACE = {"type": "object", "required": ["city"], "properties": {"city": {"type": "string", "minLength": 1}}, "additionalProperties": False}
TRIP = {"required": ["to"], "properties": {"to": PLACE, "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 30}, "price": {"type": "number", "exclusiveMinimum": 0},
                                           "stops": {"type": "array", "items": PLACE, "maxItems": 2}, "class": {"enum": ["first", "second"]}}}


@pytest.mark.parametrize("extra,problem", [
    ({}, None), ({"days": None}, None), ({"days": 3.0}, None), ({"days": True}, "days is not of type integer or null"), ({"days": 0}, "days is too small"),
    ({"days": 31}, "days is too large"), ({"price": 0}, "price is too small"), ({"price": 0.5}, None), ({"to": {}}, "missing to.city"), ({"to": {"city": ""}}, "to.city has a wrong length"),
    ({"to": {"city": "Bonn", "zip": 1}}, "unknown to.zip"), ({"stops": [{"city": "Ulm"}, {"city": 7}]}, "stops[1].city is not of type string"),
    ({"stops": [{"city": "Ulm"}] * 3}, "stops has a wrong number of items"), ({"class": "third"}, "class is not one of the choices"),
    ({"stops": {"result_of": "c1"}}, None), ({"note": [1, {"free": "form"}]}, None)])
def test_arguments_are_checked_at_every_depth(extra, problem):
    assert schema_problem({"to": {"city": "Bonn"}, **extra}, TRIP) == problem
