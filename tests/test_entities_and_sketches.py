"""Clustering and approximate reports checked against brute force on the small tables."""

import os
import random
from collections import Counter, defaultdict

import pytest

from compare import duck
from lotline.plans import entities, market, sellers

STATES = """
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price,
            TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage
  FROM s WHERE car_name IS NOT NULL AND dealer IS NOT NULL
    AND coalesce(regexp_matches(price_text, '[0-9]'), false) AND coalesce(regexp_matches(mileage_text, '[0-9]'), false)
)
SELECT car_link, car_name, dealer, price, mileage FROM v
QUALIFY row_number() OVER (PARTITION BY car_link ORDER BY fetched_at DESC, sighting_id DESC) = 1
"""

SPACES = "  "


def norm(x):
    if x is None:
        return None
    out, prev_space = [], False
    for ch in x.strip(SPACES):
        if ch in SPACES:
            if not prev_space:
                out.append(" ")
            prev_space = True
        else:
            out.append(ch)
            prev_space = False
    return "".join(out).lower()


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def edit_distance(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_relisted_clusters_match_all_pairs(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    states = duck(tables).sql(STATES).fetchall()
    keyed = [(link, norm(name), norm(dealer), mileage) for link, name, dealer, _, mileage in states if mileage is not None]
    edges = [
        (a[0], b[0])
        for i, a in enumerate(keyed)
        for b in keyed[i + 1 :]
        if a[1] == b[1] and a[2] == b[2] and abs(a[3] - b[3]) <= 500
    ]
    comp = components([k[0] for k in keyed], edges)
    expected = sorted((link, cid, size) for link, (cid, size) in comp.items() if size >= 2)
    got = sorted(tuple(r) for r in entities.relisted_vehicle_clusters(spark, tables).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dealer_name_clusters_match_all_pairs(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duck(tables)
    names = {norm(r[0]) for r in con.sql("SELECT dealer FROM listing_sightings WHERE dealer IS NOT NULL").fetchall()}
    names |= {norm(r[0]) for r in con.sql("SELECT title FROM dealer_records WHERE title IS NOT NULL").fetchall()}
    names.discard("private seller")
    names = sorted(names)
    edges = [
        (a, b)
        for i, a in enumerate(names)
        for b in names[i + 1 :]
        if len(a) >= 8 and len(b) >= 8 and edit_distance(a, b) <= 2
    ]
    comp = components(names, edges)
    expected = sorted((n, cid, size) for n, (cid, size) in comp.items())
    got = sorted(tuple(r) for r in entities.dealer_name_clusters(spark, tables).collect())
    assert got == expected


def test_dealer_name_clusters_chain(spark, tmp_path):
    """Made-up names: a chain of one-edit steps joins names three edits apart."""
    from lotline.operators.graph import connected_components

    names = spark.createDataFrame([("ab",), ("cd",), ("ef",), ("gh",), ("zz",)], "id string")
    edges = spark.createDataFrame([("ab", "cd"), ("cd", "ef"), ("ef", "gh")], "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(names, edges).collect()}
    assert got == {"ab": "ab", "cd": "ab", "ef": "ab", "gh": "ab", "zz": "zz"}


def test_a_long_path_is_one_component(spark):
    from lotline.operators.graph import connected_components

    path = [0, *range(70, 0, -1)]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
    found = {row.id: row.component for row in connected_components(spark.range(72), edges).collect()}
    assert found == {i: 0 if i < 71 else 71 for i in range(72)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_dealers_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = duck(tables).sql(
        "SELECT DISTINCT sighting_id, dealer FROM listing_sightings WHERE dealer IS NOT NULL"
    ).fetchall()
    counts = Counter(norm(d) for _, d in rows)
    n = len(rows)
    got = {r["name"]: r["est_sightings"] for r in sellers.approx_top_dealers(spark, tables).collect()}
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
    for name, est in got.items():
        assert counts[name] >= 0.005 * n
        assert abs(est - counts[name]) <= 0.001 * n


def test_heavy_hitters_with_few_counters(spark):
    """A tiny summary still never overestimates and keeps a dominant key."""
    from lotline.operators.sketches import heavy_hitters

    keys = ["hot"] * 500 + [f"k{i}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(4)
    got = {r["k"]: r["estimate"] for r in heavy_hitters(df, "k", share=0.2, counters=10).collect()}
    assert set(got) == {"hot"}
    assert 500 - 1000 / 11 <= got["hot"] <= 500


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = dict(
        duck(tables).sql(
            "SELECT CAST(fetched_at AS DATE), count(DISTINCT car_link) FROM listing_sightings GROUP BY 1"
        ).fetchall()
    )
    got = {r["day"]: r["listings_est"] for r in entities.approx_distinct_listings_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, est in got.items():
        assert abs(est - exact[day]) <= 0.05 * exact[day]


def _rank_ok(values, v, q):
    """v holds a rank within 0.01 of q, or within one step (1/n) where n is too small for that."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r / n - q) <= max(0.01, 1 / n) for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_price_quantiles_rank_bound(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    by_brand = defaultdict(list)
    for _, name, _, price, _ in duck(tables).sql(STATES).fetchall():
        parts = name.split(" ")
        brand = parts[1] if len(parts) > 1 else None
        if brand:
            by_brand[brand].append(price)
    got = market.approx_price_quantiles(spark, tables).collect()
    assert {r["brand"] for r in got} == set(by_brand)
    for r in got:
        prices = [p for p in by_brand[r["brand"]] if p is not None]
        assert r["listings"] == len(by_brand[r["brand"]])
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert _rank_ok(prices, r[col], q)


def test_name_clusters_match_all_pairs_of_edited_and_numbered_names(spark):
    """Numbered names form one dense group; the others are made by up to two edits of random names."""
    choose = random.Random(5)
    names = {f"motors {i:04d}" for i in range(0, 3000, 41)} | {"short", "shirt"}
    for _ in range(25):
        name = "".join(choose.choices("abcdef", k=choose.randint(7, 12)))
        for _ in range(choose.randint(1, 5)):
            names.add(name)
            for _ in range(choose.randint(1, 3)):
                at = choose.randrange(len(name))
                name = name[:at] + choose.choice(["", "x", name[at] + "y"]) + name[at + 1 :]
    names = sorted(names)
    long_names = [name for name in names if len(name) >= entities.MIN_NAME_LENGTH]
    links = [(a, b) for i, a in enumerate(long_names) for b in long_names[:i] if edit_distance(a, b) <= 2]
    expected = {name: least for name, (least, _) in components(names, links).items()}
    found = entities.cluster_names(spark.createDataFrame([(name,) for name in names], "name string")).collect()
    assert len(found) == len(names)
    assert {row.id: row.component for row in found} == expected
