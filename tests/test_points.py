import math
import random
import re

import pytest

from comparison import assert_same_rows, duck_rows, spark_rows
from corvid.operators import clustering as clu
from corvid.operators import neighbors as nb
from corvid.plans import points as plans
from corvid.sources.files import parse_points

CASE = [(0, 0.0), (1, 1.0), (2, 3.0), (3, 20.0), (4, 21.0), (5, 23.0), (6, 60.0)]


def pts_df(spark, pts):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in pts], "id bigint, vec array<double>")


def brute_knn(pts, k):
    out = []
    for i, a in pts:
        cand = sorted(((math.sqrt(sum((x - y) * (x - y) for x, y in zip(a, b))), j != i, j) for j, b in pts))
        out += [(i, j, d, r + 1) for r, (d, _, j) in enumerate(cand[:k])]
    return sorted(out)


def test_worked_example(spark):
    pts = pts_df(spark, [(i, (x, 0.0)) for i, x in CASE])
    knn = nb.knn_join(pts, 3)
    core = {r.id: r.core_dist for r in nb.core_distances(knn, min_pts=3).collect()}
    assert core == {0: 3, 1: 2, 2: 3, 3: 3, 4: 2, 5: 3, 6: 39}
    dens = {r.id: r.cluster for r in clu.density_clusters(knn, nb.core_distances(knn, min_pts=3), 5, 3).collect()}
    assert dens == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3, 6: -1}
    src = {(r.src, r.dst): r.reach for r in nb.reachability_edges(knn, nb.core_distances(knn, min_pts=3), "source").collect()}
    assert (src[(1, 2)], src[(2, 1)]) == (2.0, 3.0)


def test_fewer_points_than_min_pts(spark):
    pts = pts_df(spark, [(1, (0.0, 0.0)), (2, (1.0, 1.0)), (3, (0.0, 0.0))])
    knn = nb.knn_join(pts, 15)
    assert knn.count() == 9
    core = nb.core_distances(knn, min_pts=15).collect()
    assert all(r.core_dist is None and not r.is_core for r in core)


def test_knn_matches_brute_force_with_duplicates(spark):
    rng = random.Random(7)
    pts = [(i, (rng.gauss(0, 5) + (100 if i % 3 == 0 else 0), rng.gauss(0, 5))) for i in range(120)]
    pts += [(200 + i, pts[i][1]) for i in range(10)]  # exact repeats under other ids
    pts += [(300, (1e4, 1e4)), (301, (-1e4, 5.0))]    # far, sparse points
    want = [(s, d, round(x, 9), r) for s, d, x, r in brute_knn(pts, 15)]
    knn = nb.knn_join(pts_df(spark, pts), 15)
    assert sorted((r.src, r.dst, round(r.dist, 9), r.rank) for r in knn.collect()) == want


def test_parse_points_rejects_bad_lines(spark):
    # made-up point-file lines: formats, white space and rejects
    lines = [(0, " 1 2 "), (1, "3.5\t-4e2"), (2, ""), (3, "   "), (4, "1 2 3"), (5, "1 x"), (6, "12345.0  1.2345e+04")]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    got = {r.id: list(r.vec) for r in parse_points(df).collect()}
    assert got == {0: [1.0, 2.0], 1: [3.5, -400.0], 6: [12345.0, 12345.0]}


def test_connected_components(spark):
    nodes = spark.range(10)
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 4), (7, 8), (8, 9), (9, 7)], "src bigint, dst bigint")
    comp = {r.id: r.component for r in clu.connected_components(nodes, edges).collect()}
    assert comp == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 7}


def test_point_queries_match_sql(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        for name in ("read_points", "knn_join", "reachability_edges", "frontier"):
            got = spark_rows(getattr(plans, name)(spark, folder))
            assert_same_rows(got, duck_rows(getattr(plans, name.upper() + "_SQL"), folder, ["point_lines"]))


@pytest.mark.parametrize("dim", [2, 4])
def test_knn_stands_uneven_data(spark, dim):
    rng = random.Random(dim)
    pts = [(i, tuple(rng.gauss(0, 10 ** rng.randint(-3, 4)) for _ in range(dim))) for i in range(900)]
    pts += [(1000 + i, tuple(float(rng.randint(0, 3)) for _ in range(dim))) for i in range(100)]  # many ties
    pts.append((2000, (1e12,) * dim))
    df = pts_df(spark, pts)
    got = sorted((r.src, r.dst, r.dist, r.rank) for r in nb.knn_join(df, 6).collect())
    for a, b in zip(got, brute_knn(pts, 6), strict=True):
        assert (a[0], a[1], a[3]) == (b[0], b[1], b[3]) and math.isclose(a[2], b[2], rel_tol=1e-12)
    some = nb.knn_join(df, 6, only=spark.createDataFrame([(3,), (1001,), (2000,), (9999,)], "id bigint"))
    assert sorted((r.src, r.dst, r.dist, r.rank) for r in some.collect()) == [r for r in got if r[0] in (3, 1001, 2000)]
    distinct = df.dropDuplicates(["vec"])
    sizes = [len(r.members) for r in nb.location_cells(distinct, 12, dim).collect()]
    assert sum(sizes) == distinct.count() and min(sizes) >= 12 and max(sizes) <= 24


def test_knn_with_a_hot_location(spark):
    rng = random.Random(3)
    pts = [(i, (rng.uniform(0, 50), rng.uniform(0, 50))) for i in range(80)]
    pts += [(1000 + i, (25.0, 25.0)) for i in range(40)]  # a third of all points on one spot
    want = [(s, d, round(x, 9), r) for s, d, x, r in brute_knn(pts, 15)]
    knn = nb.knn_join(pts_df(spark, pts), 15)
    assert sorted((r.src, r.dst, round(r.dist, 9), r.rank) for r in knn.collect()) == want


def test_read_points_from_file_numbers_lines(spark, tmp_path):
    from corvid.sources.files import read_points

    # made-up point file with blank, malformed and scientific-notation lines
    body = ["1 2", "", "  3.5\t4 ", "x y", "5e0 6.0"] * 300
    path = tmp_path / "points.txt"
    path.write_text("\n".join(body) + "\n")
    got = {r.id: list(r.vec) for r in read_points(spark, str(path)).collect()}
    want = {}
    for i, line in enumerate(body):
        toks = line.split()
        if len(toks) == 2 and all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t) for t in toks):
            want[i] = [float(t) for t in toks]
    assert got == want


def test_knn_in_five_dimensions(spark):
    rng = random.Random(11)
    pts = [(i, tuple(rng.gauss(0, 3) + (20 if i % 2 else 0) for _ in range(5))) for i in range(90)]
    knn = nb.knn_join(pts_df(spark, pts), 7)
    got = sorted((r.src, r.dst, round(r.dist, 9), r.rank) for r in knn.collect())
    assert got == [(s, d, round(x, 9), r) for s, d, x, r in brute_knn(pts, 7)]


def test_cluster_profile(spark, sf_small):
    found = plans.cluster_profile_job(spark, sf_small).collect()
    labels = {r.id: r.cluster for r in plans.density_clusters(spark, sf_small).collect()}
    at = {r.id: r.vec for r in plans.points(spark, sf_small).collect()}
    assert sum(r.n_points for r in found) == len(at) and len(found) == len(set(labels.values()))
    for r in found:
        x, y = zip(*(at[i] for i, cluster in labels.items() if cluster == r.cluster))
        assert (r.n_points, r.min_x, r.max_x, r.min_y, r.max_y) == (len(x), min(x), max(x), min(y), max(y))
        assert math.isclose(r.center_x, sum(x) / len(x)) and math.isclose(r.center_y, sum(y) / len(y))


def test_cells_hardly_overlap(spark):
    rng = random.Random(5)
    pts = [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(3000)]
    cells = nb.location_cells(pts_df(spark, pts), 20, 4).select("low", "high").collect()
    inside = sum(all(a <= x <= b for a, x, b in zip(c.low, v, c.high)) for _, v in pts for c in cells)
    assert inside <= 1.1 * len(pts)  # else each search looks into many cells in vain
