"""Page rank against the stationary distribution of the surfer's full transition matrix."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tidewater.operators import page_rank as ranks
from tidewater.operators.page_rank import page_rank


def exact_scores(ids, edges, damping=0.85):
    at = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    links = np.zeros((n, n))
    for src, dst in edges:
        if src in at and dst in at:
            links[at[dst], at[src]] += 1
    out = links.sum(0)
    step = np.where(out > 0, damping * links / np.maximum(out, 1) + (1 - damping) / n, 1 / n)
    rest = np.vstack([step - np.eye(n), np.ones(n)])
    return dict(zip(ids, np.linalg.lstsq(rest, np.append(np.zeros(n), 1), rcond=None)[0]))


def graphs():
    rng = random.Random(7)
    ids = [str(i) for i in range(60)]
    hub = [(v, "0") for v in ids] + [("0", rng.choice(ids)) for _ in range(9)]
    chain = list(zip(ids, ids[1:]))
    odd = [("1", "1"), ("1", "1"), ("2", "unknown"), ("unknown", "3"), ("4", "5"), ("4", "5"), ("4", "6")]
    return {"hub": (ids, hub + odd), "chain": (ids, chain), "cycle": (ids, [*chain, (ids[-1], ids[0])]), "no edges": (ids, [])}


@pytest.mark.parametrize("name", graphs())
def test_scores_are_exact(spark, name):
    ids, edges = graphs()[name]
    vertices = spark.createDataFrame([(v, f"page {v}") for v in ids] + [("0", None), ("0", "a")], "id string, title string")
    got = {r["id"]: r for r in page_rank(vertices, spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = exact_scores(ids, edges)
    assert got.keys() == want.keys()
    assert sum(r["score"] for r in got.values()) == pytest.approx(1)
    for v in ids:
        assert got[v]["score"] == pytest.approx(want[v], rel=1e-3)
    assert got["0"]["title"] == "a"


def test_empty_graph(spark):
    vertices = spark.createDataFrame([], "id string, title string")
    assert page_rank(vertices, spark.createDataFrame([], "src string, dst string")).collect() == []


def test_pages_with_many_links_share_them_among_helpers(spark, monkeypatch):
    monkeypatch.setattr(ranks, "LINKS_PER_NODE", 5)
    ids, edges = graphs()["hub"]
    edges = edges + [("7", v) for v in ids[:40]]
    vertices = spark.createDataFrame([(v, None) for v in ids], "id string, title string")
    got = {r["id"]: r["score"] for r in page_rank(vertices, spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = exact_scores(ids, edges)
    assert got.keys() == want.keys() and all(got[v] == pytest.approx(want[v], rel=1e-3) for v in ids)


def test_pages_of_many_parts_link_to_each_other(spark, monkeypatch):
    monkeypatch.setattr(ranks, "ROWS_PER_PART", 20)
    monkeypatch.setattr(ranks, "LINKS_PER_NODE", 30)
    ids, edges = graphs()["hub"]
    edges = edges + [("7", v) for v in ids[:40]]
    vertices = spark.createDataFrame([(v, None) for v in ids], "id string, title string")
    got = {r["id"]: r["score"] for r in page_rank(vertices, spark.createDataFrame(edges, "src string, dst string"), damping=0.5).collect()}
    want = exact_scores(ids, edges, damping=0.5)
    assert got.keys() == want.keys() and all(got[v] == pytest.approx(want[v], rel=1e-3) for v in ids)


def test_a_step_sends_a_number_per_linked_page_not_a_row_per_link():
    n, other = 1000, 1 << ranks.PLACE_BITS
    links = [(v, other + v % 3, 0.5) for v in range(n)] + [(v, -1, 1.0) for v in range(n)]
    blocks = ranks._blocks(pa.table(dict(zip(("src", "dst", "share"), map(list, zip(*links))))))
    nothing = pa.table({"places": pa.array([], pa.binary()), "visits": pa.array([], pa.binary())})
    own, sent = ranks._step(blocks, nothing).to_pylist()
    assert own["part"] == 0 and len(np.frombuffer(own["visits"])) == n
    assert sent["part"] == 1 and np.frombuffer(sent["places"], np.int32).tolist() == [0, 1, 2]
    assert np.frombuffer(sent["visits"]).tolist() == [167.0, 166.5, 166.5]
