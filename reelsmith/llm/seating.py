"""Table counts of Pitman-Yor restaurants, drawn for many dishes at once.

A dish eaten by ``c`` customers, for which a new table has the weight ``a``, fills ``t`` tables
with a probability in proportion to ``a**t * S(c, t)``.  ``S`` is the generalised Stirling number:
the summed weight of all ways to seat ``c`` customers at ``t`` tables.  A draw from it reseats all
customers of the dish at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Dishes with up to this many customers are drawn from the exact distribution, others from its limit.
EXACT_CUSTOMERS = 512

#: Numbers that the tables of probabilities hold at once.
_CHUNK = 1 << 20


@lru_cache(2)
def log_seatings(discount: float, most: int = EXACT_CUSTOMERS) -> np.ndarray:
    """Logarithms of ``S(c, t)`` for all ``c`` and ``t`` up to ``most``."""
    logs = np.full((most + 1, most + 1), -np.inf)
    logs[0, 0] = 0
    tables = np.arange(1, most + 1)
    for c in range(most):
        # The next customer opens a table, or joins one of t tables with c customers in all.
        with np.errstate(divide="ignore"):
            joins = logs[c, 1:] + np.log(np.maximum(c - discount * tables, 0))
        logs[c + 1, 1:] = np.logaddexp(logs[c, :-1], joins)
    return logs


def _distributions(customers: np.ndarray, opening: np.ndarray, discount: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Dishes with equally many customers, and for each the running sums of its table counts' probabilities."""
    logs = log_seatings(discount)
    some = np.flatnonzero((customers > 1) & (customers <= EXACT_CUSTOMERS))
    some = some[np.argsort(customers[some], kind="stable")]
    counts, first = np.unique(customers[some], return_index=True)
    for c, dishes in zip(counts.tolist(), np.split(some, first[1:])):
        for lo in range(0, len(dishes), _CHUNK // c):
            at = dishes[lo : lo + _CHUNK // c]
            weights = np.log(opening[at])[:, None] * np.arange(1, c + 1) + logs[c, 1 : c + 1]
            sums = np.cumsum(np.exp(weights - weights.max(axis=1, keepdims=True)), axis=1)
            yield at, sums / sums[:, -1:]


def _limit(customers: np.ndarray, opening: np.ndarray, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of the tables beyond the first for dishes with many customers.

    They are those of a Poisson number of tables, of sizes with the generating function
    ``1 - (1 - x)**discount``, given that the sizes add up to ``customers``.
    """
    low, high = np.full(len(customers), -700.0), np.zeros(len(customers))
    for _ in range(60):  # halve the range of log(1 - x) until x gives the right number of customers
        middle = (low + high) / 2
        over = np.log(-np.expm1(middle)) + (discount - 1) * middle > np.log(customers / opening)
        low, high = np.where(over, middle, low), np.where(over, high, middle)
    rest = np.exp(low)
    mean = opening / discount * -np.expm1(discount * low)
    variance = mean - opening * rest**discount * (1 - rest) / (rest + (1 - discount) * (1 - rest))
    return mean * (1 - 1 / customers), np.maximum(variance, 0)


def expected_tables(customers: np.ndarray, opening: np.ndarray, discount: float) -> np.ndarray:
    """Mean number of tables of each dish over all seatings."""
    tables = np.minimum(customers, 1).astype(float)
    for at, sums in _distributions(customers, opening, discount):
        tables[at] = 1 + (1 - sums[:, :-1]).sum(axis=1)
    many = np.flatnonzero(customers > EXACT_CUSTOMERS)
    tables[many] += _limit(customers[many], opening[many], discount)[0]
    return tables


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """A random number of tables for each dish; ``opening`` is the weight of a new table for it."""
    tables = np.minimum(customers, 1).astype(np.int64)
    for at, sums in _distributions(customers, opening, discount):
        tables[at] = 1 + (sums[:, :-1] < rng.random(len(at))[:, None]).sum(axis=1)
    many = np.flatnonzero(customers > EXACT_CUSTOMERS)
    mean, variance = _limit(customers[many], opening[many], discount)
    # A binomial number has this mean and variance; with next to no difference between them it is a Poisson number.
    share = np.clip(1 - variance / np.maximum(mean, 1e-300), 1e-6, 1)
    tables[many] += np.minimum(rng.binomial(np.rint(mean / share).astype(np.int64), share), customers[many] - 1)
    return tables
