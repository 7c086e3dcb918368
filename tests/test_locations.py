"""Crimes placed in boundaries of very different sizes."""

import random

from starloom.plans.incident import locate_crimes


def test_boundaries_of_any_size_enclose_their_crimes(spark):
    """Made-up rectangles from a few metres to half the globe, one with a stray vertex, in a
    fine grid that would cut the large ones into hundreds of millions of cells."""
    rng = random.Random(6)
    boxes = [(x, y, x + w, y + w / 2) for w in (0.0001, 0.01, 0.02, 0.3, 5.0, 160.0) for x, y in
             [(rng.uniform(-80, 10), rng.uniform(-60, 5)) for _ in range(3)]]
    rings = [[(a, b), (c, b), (c, d), (a, d), (a, b)] for a, b, c, d in boxes]
    rings.append([(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (170.0, 80.0), (0.0, 1.0), (0.0, 0.0)])
    hoods = [("f", str(i), [(str(y), str(x)) for x, y in ring]) for i, ring in enumerate(rings)]
    hoods += [("f", "empty", []), ("f", "none", None), ("f", "odd", [("x", None)]), ("f", "point", [("1.0", "1.0")])]
    frame = spark.createDataFrame(hoods, "force_id string, id string, boundary array<struct<latitude: string, longitude: string>>")
    points = [((a + c) / 2, (b + d) / 2) for a, b, c, d in boxes] + [(rng.uniform(-90, 170), rng.uniform(-60, 80)) for _ in range(200)]
    crimes = spark.createDataFrame([(i, y, x) for i, (x, y) in enumerate(points)], "id long, latitude double, longitude double")

    def inside(x, y, ring):
        return sum((p[1] > y) != (q[1] > y) and x < p[0] + (q[0] - p[0]) * (y - p[1]) / (q[1] - p[1])
                   for p, q in zip(ring, ring[1:] + ring[:1])) % 2 == 1

    found = {(r.crime_id, r.neighborhood_id) for r in locate_crimes(crimes, frame, cell=0.0001).collect()}
    assert found == {(i, str(h)) for i, (x, y) in enumerate(points) for h, ring in enumerate(rings) if inside(x, y, ring)}
