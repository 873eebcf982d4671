"""Builders of small reading tables for tests."""

from __future__ import annotations

import numpy as np

from fleetwear.schema import ENGINE_READINGS, MEASUREMENTS


def readings_frame(spark, rows):
    """rows: (engine_id, cycle, {measurement: value}) with unspecified measurements 1.0; arrival fixed."""
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    out = []
    for engine, cycle, values in rows:
        out.append(tuple([engine, cycle, t, t] + [values.get(m, 1.0) for m in MEASUREMENTS]))
    return spark.createDataFrame(out, ENGINE_READINGS)


def random_fleet(spark, units=5, cycles=80, seed=42, wear=0.1):
    """Seeded units with sensors N(500, 10) plus a wear term growing with the cycle."""
    rng = np.random.default_rng(seed)
    rows = []
    for u in range(1, units + 1):
        for c in range(1, cycles + 1):
            vals = {m: float(rng.normal(500, 10) + wear * c) for m in MEASUREMENTS}
            vals.update(op1=float(rng.normal(0, 0.01)), op2=float(rng.normal(0, 0.01)), op3=100.0)
            rows.append((u, c, vals))
    return readings_frame(spark, rows)
