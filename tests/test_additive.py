"""The baseline over any dimensions equals a least-squares fit on the whole grid."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from retailcast.operators.additive import fitted_grid, grid_r2

FIT, SCORE = ("2023-12-20", "2023-12-31"), ("2024-01-01", "2024-01-07")


def _days(start, end):
    first, last = map(dt.date.fromisoformat, (start, end))
    return [first + dt.timedelta(i) for i in range((last - first).days + 1)]


def _rows():
    rnd = random.Random(4)
    rows = []
    for day in _days(FIT[0], SCORE[1]):
        for _ in range(25):
            rows.append((day, rnd.choice(["n", "s", "e", None]), rnd.choice(["A", "a", "b "]), rnd.choice("xy"), rnd.uniform(-5, 50)))
    # a level seen only outside the fit window, and a missing measure
    return rows + [(dt.date(2020, 1, 1), "w", "A", "x", 3.0), (dt.date(2023, 12, 24), "n", "A", "x", None)]


def _least_squares(rows, dims):
    places = {"region": 1, "kind": 2, "size": 3}
    levels = [sorted({r[places[d]] for r in rows} - {None}) for d in dims]
    sold = {}
    for r in rows:
        key = (r[0], *[r[places[d]] for d in dims])
        sold[key] = sold.get(key, 0.0) + (r[4] or 0.0)

    def row(day, combination):
        return [1.0, *(day.isoweekday() == w for w in range(1, 8)), *(c == x for c, own in zip(combination, levels) for x in own)]

    fit = [(d, c) for d in _days(*FIT) for c in itertools.product(*levels)]
    x, y = np.array([row(*f) for f in fit], float), np.array([sold.get((d, *c), 0.0) for d, c in fit])
    solution = np.linalg.lstsq(x, y, rcond=None)[0]
    score = [(d, c) for d in _days(*SCORE) for c in itertools.product(*levels)]
    found = {(d, *c): float(np.array(row(d, c), float) @ solution) for d, c in score}
    actual = np.array([sold.get(k, 0.0) for k in found])
    return found, 1 - ((actual - np.array(list(found.values()))) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


@pytest.mark.parametrize("dims", [["region"], ["kind", "region"], ["region", "kind", "size"]])
def test_closed_form_equals_least_squares(spark, dims):
    from retailcast.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    rows = _rows()
    cells = spark.createDataFrame(rows, "date date, region string, kind string, size string, total_sales double")
    want, r2 = _least_squares(rows, dims)
    got = {tuple(r)[:-1]: r.prediction for r in fitted_grid(cells, dims, FIT, SCORE).collect()}
    assert got == pytest.approx(want)
    turned = dims[::-1]
    again = {(r.date, *[r[d] for d in dims]): r.prediction for r in fitted_grid(cells, turned, FIT, SCORE).collect()}
    assert again == pytest.approx(want)
    assert grid_r2(cells, dims, FIT, SCORE) == pytest.approx(r2)
