"""Connected components of small graphs."""

from __future__ import annotations

from lakeshift.llm.components import connected_components


def test_components_of_paths_and_stars(spark, monkeypatch):
    path = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(90, 50), (50, 70), (7, 7), (99, 99)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(path).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {50: 50, 70: 50, 90: 50, 99: 99}
    stars = spark.createDataFrame([(1, 2), (1, 3), (9, 4)], "a long, b long")
    cuts, cut = [], type(stars).checkpoint
    monkeypatch.setattr(type(stars), "checkpoint", lambda frame, *args: cuts.append(1) or cut(frame, *args))
    assert {tuple(row) for row in connected_components(stars).collect()} == {(1, 1), (2, 1), (3, 1), (4, 4), (9, 4)}
    assert len(cuts) == 1  # no pass over a finished graph
