"""Vectors compared tile by tile against all products at once; all vectors are made up for the tests."""

import numpy as np
import pytest

from tidewater.llm import embedding_tiles
from tidewater.llm.embedding_tiles import near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, copies int"


def made_up_vectors():
    rng = np.random.default_rng(3)
    rows = list(rng.normal(size=(200, 12)))
    chain = rng.normal(size=12)
    for _ in range(12):                       # neighbours are close, the ends are not
        chain = chain + rng.normal(size=12) * 0.15
        rows.append(chain)
    rows += [rows[5] * 3, rows[5], rows[5]]   # a scaled copy and equal ones
    rows += [rows[6] + rng.normal(size=12) * 0.01 for _ in range(40)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]
    return [None if row is None else [None if x is None else float(x) for x in row] for row in rows + odd]


def all_products(rows, cosine):
    usable = [k for k, row in enumerate(rows) if row and None not in row and np.isfinite(row).all() and any(row)]
    units = {k: np.float32(rows[k]).astype(float) / np.linalg.norm(np.float32(rows[k]).astype(float)) for k in usable}
    links = {k: [m for m in usable if m != k and len(rows[m]) == len(rows[k]) and units[k] @ units[m] >= cosine]
             if k in units else [] for k in range(len(rows))}
    component = list(range(len(rows)))
    for _ in rows:
        component = [min([component[k], *[component[m] for m in links[k]]]) for k in range(len(rows))]
    return {k: (len(links[k]), component[k], component[k] == k) for k in links}


@pytest.mark.parametrize("tile", [40, 8192])
def test_links_equal_all_products(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_tiles, "TILE", tile)
    rows = made_up_vectors()
    table = spark.createDataFrame([(k, row, 1, "x", 0) for k, row in enumerate(rows)], SCHEMA)
    found = near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == all_products(rows, 0.95)


def test_rows_without_identifier_and_empty_tables(spark):
    table = spark.createDataFrame([(None, [1.0, 0.0], 1, "x", 0), (4, [1.0, 0.0], 1, "x", 0)], SCHEMA)
    assert sorted(map(tuple, near_duplicate_vectors(table).collect()), key=str) == [(4, 0, 4, True), (None, 0, None, True)]
    assert near_duplicate_vectors(table.limit(0)).count() == 0
