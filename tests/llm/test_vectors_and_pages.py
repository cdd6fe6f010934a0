"""Vector searches against brute force, and archives written and read back."""

import gzip
import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import impact_search, vector_dedup, warc


@pytest.fixture(scope="module")
def vectors(spark):
    # Made-up vectors: tight groups, copies, and rows that cannot take part.
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((150, 16))
    x = np.concatenate([centres, centres[:40] + 0.05 * rng.standard_normal((40, 16)), centres[:1] + 0.02 * rng.standard_normal((60, 16)), centres[:3]])
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (904, [float("inf")] * 16)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), x.astype(np.float32).astype(float)


def test_search_equals_brute_force(vectors, monkeypatch):
    df, x = vectors
    whole = df.select("vec_id", impact_search.quantised(F.col("embedding"), 8).alias("embedding"))
    got = impact_search.top_k_search(whole.filter("vec_id <> 901"), F.col("vec_id") % 7 == 0, 5).collect()
    z, want = np.floor(8 * x), set()
    for q in range(0, len(x), 7):
        scores = z @ z[q]
        best = [int(i) for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:5]
        want |= {(q, r, i, int(scores[i])) for r, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    # Small blocks, and rows that occur twice.
    monkeypatch.setattr(impact_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(impact_search, "QUERIES_AT_ONCE", 3)
    twice = whole.filter("vec_id <> 901")
    got = impact_search.top_k_search(twice.union(twice), F.col("vec_id") % 7 == 0, 5).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert impact_search.top_k_search(whole.limit(0), F.lit(True), 5).isEmpty()


def test_index_stops_only_on_proof():
    rng = np.random.default_rng(4)
    x = np.rint(6 * rng.standard_normal((3000, 32)))
    for (members, scores), query in zip(impact_search.ImpactIndex(x).search(x[:20], 10), x[:20]):
        assert sorted(scores)[-10:] == sorted(x @ query)[-10:] and len(members) == len(scores)


def test_vector_links_equal_brute_force(vectors):
    df, x = vectors
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    reached = near | np.eye(len(x), dtype=bool)
    for _ in range(8):
        reached = (reached.astype(int) @ reached.astype(int)) > 0
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert all(got[i] == (near[i].sum(), reached[i].argmax()) for i in range(len(x)))
    assert all(got[i] == (0, i) for i in range(900, 905))
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).isEmpty()


def test_tight_groups_next_to_each_other_are_linked(spark):
    # Made-up vectors: pairs of groups of 15; cosines are about 0.99 within a group and 0.96 between the two.
    rng = np.random.default_rng(8)
    rows = []
    for _ in range(20):
        centre, aside = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        for side in (-0.14, 0.14):
            rows += list(centre + side * aside + 0.008 * rng.standard_normal((15, 64)))
    x = np.array(rows)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.95).sum(1) - 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert got == {i: (near[i], i // 30 * 30) for i in range(len(x))}


def test_audit_grows_until_it_holds_links(spark):
    # Made-up vectors: 3,000 alone and one pair of near duplicates.
    x = np.random.default_rng(9).standard_normal((3001, 16))
    x[3000] = x[0] + 0.01
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "node long, unit array<double>")
    assert {tuple(r) for r in vector_dedup._audit(nodes, 3001, 0.95).collect()} == {(0, 3000), (3000, 0)}


def test_planes_and_rounds_follow_the_number_of_vectors():
    few, many = map(vector_dedup._planes, (10_000, 1_000_000_000))
    assert few < 12 < many
    assert 1 < vector_dedup._rounds_needed(few, 0.95, 0.98) < vector_dedup._rounds_needed(many, 0.95, 0.98)


def test_archives_round_trip(spark, scratch):
    long, short = b"<p>\r\n\r\nWARC/1.1\r\n" * 80, b"same"
    rows = [(1, "http://a/ü\r\nx", long), (2, None, long), (3, "u", short), (4, "u", short), (5, "u", None), (6, "u", bytes(range(256)) * 9)]
    records = spark.createDataFrame(rows, "id long, uri string, payload binary")
    path = f"{scratch}/archives"
    warc.write_archives(warc.resolve_revisits(records), path)
    got = {int(r["id"]): r for r in warc.read_archives(spark, path).collect()}
    assert {i: bytes(r["payload"]) for i, r in got.items()} == {i: b"" if i == 1 else p or b"" for i, _, p in rows}
    assert (got[1]["record_type"], got[1]["refers_to"]) == ("revisit", "2")
    sizes = {int(r["id"]): r["payload_bytes"] for r in warc.with_original_sizes(warc.read_archives(spark, path)).collect()}
    assert sizes == {i: len(p or b"") for i, _, p in rows}
    # Any gzip reader can unpack the files.
    assert sum(gzip.open(f).read().count(b"WARC-Record-ID") for f in glob.glob(f"{path}/part-*")) == len(rows)
    assert warc.resolve_revisits(records.limit(0)).isEmpty()


def test_members_end_in_the_separator():
    for record in (b"", b"x" * 100, bytes(17 << 20)):
        assert gzip.decompress(warc._member(record) + b"\0") == record
