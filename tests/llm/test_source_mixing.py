"""Source mixing against a plain walk over every source's documents."""

from fractions import Fraction

import numpy as np
import pytest

from tidewater.llm.source_mixing import emit_copies, mix_sources


def shared_targets(sizes, weights=(3, 1, 2)):
    """Targets by the stated rule in exact fractions: share, cap, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target = dict.fromkeys(order, Fraction(0))
    left, open_sources = Fraction(3, 2) * sum(sizes.values()), [s for s in order if sizes[s]]
    while left > 0:
        total = sum(weight[s] for s in open_sources)
        for s in open_sources:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in open_sources)
        target = {s: min(t, 2 * sizes[s]) for s, t in target.items()}
        open_sources = [s for s in open_sources if target[s] < 2 * sizes[s]]
    return target


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up documents: one source holds a third, sizes are skewed, some are empty or have no source.
    rng = np.random.default_rng(5)
    rows = [(i, int(size), "big" if i % 3 == 0 else f"s{i % 8}") for i, size in enumerate(rng.lognormal(4, 1.5, 3000))]
    odd = [(9000, None, "s1"), (9001, 0, "empty"), (9002, 7, None), (9003, 5, ""), (None, 4, "big"), (9, 11, "s1"), (9, 11, "s1")]
    return spark.createDataFrame([(*r, "mine") for r in rows + odd], "doc_id long, size long, source string, target string")


def test_targets_and_copies(docs):
    got = mix_sources(docs).collect()
    assert len(got) == docs.count()
    of_source = {}
    for r in got:
        of_source.setdefault(r["source"], []).append(r)
    sizes = {s: sum(r["size"] or 0 for r in rows) for s, rows in of_source.items()}
    targets = shared_targets(sizes)
    for source, rows in of_source.items():
        assert {r["source_size"] for r in rows} == {sizes[source]}
        assert rows[0]["target"] == pytest.approx(float(targets[source]))
        taken = sum(r["copies"] * (r["size"] or 0) for r in rows)
        assert abs(taken - targets[source]) <= max(r["size"] or 0 for r in rows) + 1
        rate = rows[0]["target"] / sizes[source] if sizes[source] else 0
        assert all(int(rate) <= r["copies"] <= -int(-rate // 1) for r in rows)


def test_same_copies_however_rows_are_dealt(docs):
    first, again = (sorted(map(str, mix_sources(d).collect())) for d in (docs, docs.repartition(7, "size")))
    assert first == again


def test_rows_are_emitted_once_per_copy(docs):
    mixed = mix_sources(docs)
    emitted = emit_copies(mixed)
    assert emitted.columns == mixed.columns == ["doc_id", "size", "source", "source_size", "target", "copies"]
    assert emitted.count() == mixed.agg({"copies": "sum"}).first()[0]


def test_empty_table(docs):
    assert mix_sources(docs.limit(0)).isEmpty()
