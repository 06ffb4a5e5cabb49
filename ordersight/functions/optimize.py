"""Minimisation of smooth functions of a few parameters, for fits on small tables of counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def minimize(f: Callable[[np.ndarray], float], starts: Sequence[Sequence[float]], step: float = 0.5, turns: int = 2000) -> tuple[np.ndarray, float]:
    """The best point found from any of ``starts``, and its value, by the simplex search of Nelder
    and Mead. Each search begins anew at its result until that no longer helps."""
    best, least = np.asarray(starts[0], float), np.inf
    for start in starts:
        point, value, size = np.asarray(start, float), f(np.asarray(start, float)), step
        while True:
            found, lower = _simplex(f, point, size, turns)
            gain, size = value - lower, max(size / 4, 1e-3)
            if lower < value:
                point, value = found, lower
            if not gain > 1e-10 * (1 + abs(value)):
                break
        if value < least:
            best, least = point, value
    return best, float(least)


def _simplex(f: Callable[[np.ndarray], float], start: np.ndarray, step: float, turns: int) -> tuple[np.ndarray, float]:
    points = np.vstack([start, start + step * np.eye(len(start))])
    values = np.array([f(p) for p in points])
    for _ in range(turns):
        order = np.argsort(values)
        points, values = points[order], values[order]
        if np.abs(points[1:] - points[0]).max() < 1e-9:
            break
        centre = points[:-1].mean(axis=0)
        try_at = lambda t: (p := centre + t * (points[-1] - centre), f(p))
        moved = try_at(-1.0)
        if moved[1] < values[0]:
            moved = min(moved, try_at(-2.0), key=lambda m: m[1])
        elif moved[1] >= values[-2]:
            moved = min(moved, try_at(-0.5), try_at(0.5), key=lambda m: m[1])
        if moved[1] < values[-1]:
            points[-1], values[-1] = moved
        else:
            points[1:] = (points[1:] + points[0]) / 2
            values[1:] = [f(p) for p in points[1:]]
    at = int(np.argmin(values))
    return points[at], float(values[at])
