"""History jobs against plain-Python day-by-day models, and the replay laws."""

from __future__ import annotations

import datetime as dt

from ledgerline import schemas
from ledgerline.functions import is_open
from ledgerline.operators import scd2
from ledgerline.plans import history
from ledgerline.plans.month import Month, work_dir
from ledgerline.plans.warehouse import Store, replay_day_by_day
from tests.conftest import data_dir

OPEN = dt.datetime(9999, 12, 31)


def _model_current(hist_rows, staged_rows, spec):
    """Day by day: a staged row changes its key when it differs from every open version; two changes refuse the day."""
    cols = spec.columns
    rows = [list(r) for r in hist_rows]
    by_day = {}
    for r in staged_rows:
        by_day.setdefault(r[-1], set()).add(tuple(r[:-1]))
    conflicts = set()
    for start in sorted(by_day):
        per_key = {}
        for r in by_day[start]:
            per_key.setdefault(r[0], set()).add(r)
        for key, staged in per_key.items():
            open_rows = [h for h in rows if h[0] == key and h[-1].date() == OPEN.date()]
            current = {tuple(h[: len(cols)]) for h in open_rows}
            new = [s for s in staged if s not in current]
            if len(new) >= 2:
                conflicts.add((key, start))
            elif len(new) == 1:
                for h in open_rows:
                    h[-1] = start
                rows.append(list(new[0]) + [start, OPEN])
    return sorted(map(tuple, rows), key=repr), conflicts


def _check_corrected(spark, dimension):
    root = data_dir("sf0.001")
    m = Month(spark, root)
    spec = schemas.corrected(schemas.DIMENSIONS[dimension])
    hist = [tuple(r) for r in m.history(dimension).collect()]
    staged = [tuple(r) for r in m.staged_days(dimension, spec).select(*spec.columns, "start_dt").collect()]
    want, want_conflicts = _model_current(hist, staged, spec)
    versions, conflicts = scd2.rebuild_current(m.history(dimension), m.staged_days(dimension, spec), spec)
    got = sorted((tuple(r) for r in scd2.history_columns(versions, spec).collect()), key=repr)
    assert got == want
    got_conflicts = {(r.business_key, dt.datetime.combine(r.business_date + dt.timedelta(days=1), dt.time())) for r in conflicts.collect()}
    assert got_conflicts == want_conflicts


def test_corrected_clients_match_model(spark):
    _check_corrected(spark, "clients")


def test_corrected_terminals_match_model(spark):
    _check_corrected(spark, "terminals")


def test_replay_laws_and_final_state(spark):
    root = data_dir("sf0.001")
    m = Month(spark, root)
    store = Store(spark, work_dir(spark, "test_replay"))
    stats = sorted(replay_day_by_day(store, m).collect(), key=lambda r: (r.dimension, r.business_date))
    for d in history.DIMENSIONS:
        spec = schemas.DIMENSIONS[d]
        rows = [r for r in stats if r.dimension == d]
        prev = m.history(d).count()
        for r in rows:
            assert r.total_after == prev + r.inserted
            prev = r.total_after
        rebuilt = scd2.history_columns(m.versions(d), spec)
        assert sorted(map(repr, store.history(d).collect())) == sorted(map(repr, rebuilt.collect()))
        assert rows[-1].open_after == rebuilt.where(is_open("end_dt")).count()
