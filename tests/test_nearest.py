"""Nearest neighbours on a sphere against measuring every distance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hedonic.operators.nearest import EARTH_KM, nearest
from hedonic.plans import studies


def all_distances(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    phi, lam = np.radians(lat), np.radians(lon)
    a = np.sin((phi[:, None] - phi) / 2) ** 2 + np.cos(phi[:, None]) * np.cos(phi) * np.sin((lam[:, None] - lam) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(a, 1)))


def check(found: dict[int, list], keys: np.ndarray, lat: np.ndarray, lon: np.ndarray, k: int) -> None:
    away = all_distances(lat, lon)
    for i, key in enumerate(keys):
        order = [j for j in np.lexsort((keys, away[i].round(9))) if j != i][:k]
        got = found[int(key)]
        assert [o["km"] for o in got] == pytest.approx([away[i, j] for j in order], rel=1e-9, abs=1e-6)
        assert sorted(o["value"] for o in got if o["km"] < got[-1]["km"] * (1 - 1e-9)) == sorted(lat[j] for j in order if away[i, j] < away[i, order[-1]] * (1 - 1e-9))
        same = [o["key"] for o in got if o["km"] == 0]
        assert same == [int(keys[j]) for j in order if away[i, j] == 0]


def test_towns_poles_date_line_and_shared_places(spark):
    pick = np.random.default_rng(5)
    town = pick.normal([34.0, -118.0], 0.01, (400, 2))
    places = [town, [[34.0, -118.0]] * 30, [[90.0, 0.0], [89.99, 170.0], [-90.0, 5.0]], [[10.0, 179.999], [10.0, -179.999], [10.0, 0.0]], pick.uniform([-80, -180], [80, 180], (40, 2))]
    lat, lon = np.concatenate(places).T
    keys = pick.permutation(len(lat)) * 3
    rows = spark.createDataFrame([(int(i), float(a), float(b)) for i, a, b in zip(keys, lat, lon)], "id long, latitude double, longitude double")
    found = {r["id"]: r["nearest"] for r in nearest(rows.withColumn("v", rows.latitude), 5, "id", "v").collect()}
    check(found, keys, lat, lon, 5)


def test_fewer_rows_than_wanted(spark):
    rows = spark.createDataFrame([(1, 10.0, 20.0, 5.0), (2, -10.0, -160.0, 7.0)], "id long, latitude double, longitude double, v double")
    found = {r["id"]: r["nearest"] for r in nearest(rows, 5, "id", "v").collect()}
    assert [o["key"] for o in found[1]] == [2] and found[2][0]["km"] == pytest.approx(math.pi * EARTH_KM)
    (alone,) = nearest(rows.where("id = 1"), 5, "id", "v").collect()
    assert alone["nearest"] == []
    assert nearest(rows.limit(0), 5, "id", "v").isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_comparable_sales(spark, request, folder):
    got = studies.comparable_sale_values(spark, request.getfixturevalue(folder)).toPandas()
    parcels = studies.tables.read_parcels(spark, studies.tables.table_path(request.getfixturevalue(folder), "parcels")).select("parcelid", "latitude", "longitude").toPandas()
    homes = got.merge(parcels.drop_duplicates("parcelid"), on="parcelid")
    away = all_distances(homes.latitude.to_numpy(), homes.longitude.to_numpy())
    np.fill_diagonal(away, np.inf)
    order = np.lexsort((np.broadcast_to(homes.parcelid.to_numpy(), away.shape), away), axis=1)[:, :5]
    assert got.parcelid.is_unique and len(homes) == len(got) > 100 and (homes.n_comparables == 5).all()
    assert np.allclose(homes.farthest_km, np.take_along_axis(away, order[:, 4:], 1)[:, 0], rtol=1e-9)
    assert np.allclose(homes.comparable_value, homes.assessed_value.to_numpy()[order].mean(axis=1), rtol=1e-9)
