"""Baseline documents against a plain-Python reading of the same files."""

import json
import math

import duckdb

from tests.frames import _close
from tidemark.plans import baseline_docs

DEFAULTS = {"temp": (0.0, 1.0), "sal": (33.5, 0.3), "oxygen": (6.2, 0.7)}


def _num(v):
    if v is None or isinstance(v, bool) or not isinstance(v, int | float):
        return None
    return None if math.isnan(v) else float(v)


def _norm(row):
    out = {}
    for p, (md, sd) in DEFAULTS.items():
        m, s = _num(row.get(f"{p}_mean")), _num(row.get(f"{p}_std"))
        if p == "oxygen":
            m = m if m is not None else _num(row.get("dissolved_oxygen_mean"))
            s = s if s is not None else _num(row.get("dissolved_oxygen_std"))
        out[f"{p}_mean"] = md if m is None else m
        out[f"{p}_std"] = max(sd if s is None else s, 1e-6)
    return out


def _files(sf_dir):
    return duckdb.sql(f"SELECT file_name, shape, body FROM read_parquet('{sf_dir}/baseline_files.parquet')").fetchall()


def brute_global(sf_dir):
    want, bad = {}, set()
    for name, shape, body in _files(sf_dir):
        if shape not in ("global-array", "global-object"):
            continue
        try:
            doc = json.loads(body, object_pairs_hook=lambda p: p)
        except ValueError:
            bad.add(name)
            continue
        rows = [dict(r) for r in doc] if shape == "global-array" else [dict(v) | {"month": k} for k, v in doc]
        for r in rows:
            want[(name, int(r["month"]))] = _norm(r) | {"ph_mean": _num(r.get("ph_mean")), "ph_std": _num(r.get("ph_std"))}
    return want, bad


def brute_zone(sf_dir):
    want = {}
    for name, shape, body in _files(sf_dir):
        if shape != "zone-object":
            continue
        try:
            doc = json.loads(body, object_pairs_hook=lambda p: p)
        except ValueError:
            continue
        for zone, rows in doc:
            for r in rows:
                r = dict(r)
                want[(name, zone, int(r["month"]))] = _norm(r) | {"source": r.get("source"),
                                                                   "radius_deg_used": _num(r.get("radius_deg_used"))}
    return want


def _check(got, want):
    assert set(got) == set(want)
    for k, w in want.items():
        for c, v in w.items():
            assert _close(got[k][c], v, 1e-12, 1e-12), (k, c, got[k][c], v)


def test_normalize_baselines(spark, sf_dir):
    want, bad = brute_global(sf_dir)
    got = {(r.file_name, r.month): r.asDict() for r in baseline_docs.normalize_baselines(spark, sf_dir).collect()}
    _check(got, want)
    reported = {r.file_name for r in baseline_docs.unparsable_baseline_files(spark, sf_dir).collect()}
    assert reported == bad and bad


def test_load_zone_baselines(spark, sf_dir):
    want = brute_zone(sf_dir)
    got = {(r.file_name, r.zone_key, r.month): r.asDict()
           for r in baseline_docs.load_zone_baselines(spark, sf_dir).collect()}
    _check(got, want)


def test_baseline_lookup(spark, sf_dir):
    gwant, _ = brute_global(sf_dir)
    zwant = brute_zone(sf_dir)
    zone_file = min(k[0] for k in zwant)
    global_file = min(k[0] for k in gwant)
    zones = [r[0] for r in duckdb.sql(f"SELECT zone_key FROM read_parquet('{sf_dir}/sea_zones.parquet')").fetchall()]
    zrows = {(z, m): v for (f, z, m), v in zwant.items() if f == zone_file}
    grows = {m: v for (f, m), v in gwant.items() if f == global_file}
    keys = set(zones) | {z for z, _ in zrows} | {None}
    got = {(r.zone_key, r.month): r.asDict() for r in baseline_docs.baseline_lookup(spark, sf_dir).collect()}
    assert set(got) == {(k, m) for k in keys for m in range(1, 13)}
    for k in keys:
        months = sorted(m for z, m in zrows if z == k)
        for m in range(1, 13):
            if months:
                used = m if m in months else months[0]
                w, zone = zrows[(k, used)], True
            else:
                used = m if m in grows else (4 if 4 in grows else min(grows))
                w, zone = grows[used], False
            g = got[(k, m)]
            assert g["used_zone"] == zone and g["used_month"] == used, (k, m, g)
            for c in ["temp_mean", "temp_std", "sal_mean", "sal_std", "oxygen_mean", "oxygen_std"]:
                assert _close(g[c], w[c], 1e-12, 1e-12)
