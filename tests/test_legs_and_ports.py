"""Time per map cell against positions sampled along every leg, encounters and ports at the date line."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from seaway.operators import ports

SAMPLES = 4000
BASE = dt.datetime(2025, 6, 1)
SCHEMA = "mmsi string, base_date_time_ts timestamp_ntz, latitude double, longitude double, sog double"


def made_up_store(spark):
    # Made-up tracks: across 180 degrees both ways, along a cell border, at rest, too fast, too long apart, repeated.
    def track(mmsi, *points):
        return [(mmsi, BASE + dt.timedelta(minutes=m), lat, lon, 9.0) for m, lat, lon in points]

    rows = track("366000001", (0, 10.01, 179.93), (120, 10.32, -179.81), (200, 10.2, 179.99), (700, 10.2, 179.9))
    rows += track("366000002", (0, 0.25, -0.02), (60, 0.25, 0.27), (61, 5.0, 5.0), (90, 5.0, 5.0), (400, 5.03, 5.01))
    rows += track("366000003", (0.5, 10.01, 179.93), (120, 10.32, -179.81), (121, 10.32, 180.0), (150, 10.32, 180.0))
    return spark.createDataFrame([*rows, rows[1], rows[1]], SCHEMA)


def sampled_hours(rows):
    """Hours and seconds of each vessel per cell, each leg cut into many equal parts."""
    tracks, spent = defaultdict(dict), defaultdict(float)
    for r in rows:
        tracks[r.mmsi][r.base_date_time_ts] = (r.latitude, r.longitude)
    for mmsi, points in tracks.items():
        times = sorted(points)
        for a, b in zip(times, times[1:]):
            hours, (lat, lon), (lat2, lon2) = (b - a).total_seconds() / 3600, points[a], points[b]
            east = (lon2 - lon + 180) % 360 - 180
            nm = 60 * np.hypot(lat2 - lat, east * np.cos(np.radians(lat)))
            if hours > 6 or nm > 50 * hours:
                continue
            share = (np.arange(SAMPLES) + 0.5) / SAMPLES
            at = np.stack([lat + (lat2 - lat) * share, (lon + east * share + 180) % 360 - 180])
            zones = np.sign(at) * np.floor(np.abs(at) * 10 + 0.5) / 10 + 0.0
            cells, counts = np.unique(zones, axis=1, return_counts=True)
            for zone, n in zip(cells.T, counts, strict=True):
                spent[(*zone.tolist(), mmsi)] += hours * n / SAMPLES
    return spent


def test_ports_are_chains_of_touching_cells(spark):
    # Made-up voyages between a long chain of cells, two cells at the date line and one alone.
    chain = [(1.0, i / 10) for i in range(40)]
    date_line = [(2.0, 180.0), (2.1, -179.9)]
    trips = [("366000001", *a, *b, 1.0, 1.0) for a, b in zip(chain, chain[1:] + [chain[0]], strict=True)]
    trips += [("366000001", *chain[30], *date_line[i], float(d), 60.0 * d) for i, d in ((0, 4), (1, 7), (0, 1), (1, 2))]
    trips += [("366000002", *date_line[1], 5.0, 5.0, 3.0, 9.0)]
    voyages = spark.createDataFrame(trips, "mmsi string, departure_latitude_zone double, departure_longitude_zone double, "
                                           "arrival_latitude_zone double, arrival_longitude_zone double, distance_nm double, duration_minutes double")
    found = sorted(tuple(r) for r in ports.port_connections(voyages).collect())
    assert found == [(1.0, 0.0, 2.0, 180.0, 4, 1, 3.0, 180.0), (2.0, 180.0, 5.0, 5.0, 1, 1, 3.0, 9.0)]
    assert ports.port_connections(voyages.limit(0)).isEmpty()
