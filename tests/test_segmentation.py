"""Segmentation of long arms: the arc search, the tail approximation and planted gains."""

import tracemalloc

import numpy as np
import pytest

from ploidy.functions import segmentation as sg


@pytest.mark.parametrize("n", [5, 40, 333])
def test_arc_search_finds_the_best_of_all_arcs(n):
    random = np.random.default_rng(n)
    for _ in range(30):
        x = random.normal(size=n) + (np.arange(n) < random.integers(n)) * random.choice([0, 2])
        c = np.concatenate([[0.0], np.cumsum(x - x.mean())])
        stat, i, j = sg.best_arc(c, 2)
        want, a, b = (v[0] for v in sg._max_arc_stat(c[None, :], 2))
        assert stat == pytest.approx(want) and (i, j) == (a, b)


def test_tail_approximation_is_near_the_simulated_share():
    random = np.random.default_rng(2)
    n, shortest, found = 300, 26, []
    i, j = np.triu_indices(n + 1, 1)
    keep = (j - i >= shortest) & (n - j + i >= shortest)
    i, j = i[keep], j[keep]
    for _ in range(1_000):
        x = random.normal(size=n)
        c = np.concatenate([[0.0], np.cumsum((x - x.mean()) / x.std())])
        found.append((np.abs(c[j] - c[i]) * sg._arc_scale(j - i, n)).max())
    for stat in (3.6, 4.0):
        assert np.mean(np.array(found) >= stat) == pytest.approx(sg.long_arc_tail(stat, n, shortest), rel=0.5)


def test_long_inputs_split_where_the_permutation_test_does(monkeypatch):
    random = np.random.default_rng(4)
    plants = [[(100, 160, 1.5)], [(40, 48, 3.0)], [(0, 120, -1.0), (200, 230, 2.0)], []]
    profiles = []
    for plan in plants:
        x = random.normal(scale=0.5, size=300)
        for start, end, level in plan:
            x[start:end] += level
        profiles.append(x)
    quick = [sg.cbs(x, nperm=300) for x in profiles]
    monkeypatch.setattr(sg, "LONG_INPUT", 10_000)
    assert quick == [sg.cbs(x, nperm=300) for x in profiles]
    for plan, found in zip(plants, quick):
        cuts = [start for start, _ in found]
        assert all(min(abs(c - edge) for c in cuts) <= 3 for start, end, _ in plan for edge in (start, end))
    assert len(quick[-1]) == 1


def test_an_arm_of_fifty_thousand_bins():
    x = np.random.default_rng(6).normal(scale=0.3, size=50_000)
    x[10_000:10_040] += 1.5
    x[30_000:] -= 0.2
    tracemalloc.start()
    cuts = [a for a, _ in sg.cbs(x)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500_000_000
    assert len(cuts) == 4 and np.abs(np.array(cuts) - [0, 10_000, 10_040, 30_000]).max() < 30
