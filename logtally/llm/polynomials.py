"""Characteristic polynomials of whole-number matrices, exactly, and their real roots.

The polynomial is computed modulo many primes, each on its own, and put together
by Chinese remaindering. All roots must be real, as those of symmetric matrices
are. Then the sign changes in the coefficients of p(x + t) count the roots above
t, and halving intervals isolates and narrows each root to any precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

# Roots are known to this share of their size.
_BITS = 80


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 2**32."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 7, 61):
        power = pow(base, odd, n)
        if power in (1, n - 1):
            continue
        for _ in range(twos - 1):
            power = power * power % n
            if power == n - 1:
                break
        else:
            return False
    return True


def primes() -> Iterator[int]:
    """Primes below 2**31, the largest first."""
    return (n for n in range(2**31 - 1, 2**30, -2) if _is_prime(n))


def enough_primes(trace: int, size: int) -> list[int]:
    """Primes whose product exceeds twice any coefficient, for a matrix without negative eigenvalues."""
    bits = size * math.log2(1 + Fraction(trace, size)) + 2
    return [p for _, p in zip(range(math.ceil(bits / 30)), primes(), strict=False)]


def characteristic_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``p``, the constant first, by way of Hessenberg form."""
    h = np.array(matrix % p, dtype=np.int64)
    d = len(h)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    found = np.zeros((d + 1, d + 1), dtype=np.int64)  # row m: the polynomial of the first m rows and columns
    found[0, 0] = 1
    for m in range(1, d + 1):
        steps = np.ones(m, dtype=np.int64)  # products of the entries below the diagonal, from each row to the last
        for i in range(m - 2, -1, -1):
            steps[i] = steps[i + 1] * h[i + 1, i] % p
        weights = h[:m, m - 1] * steps % p
        found[m] = (np.roll(found[m - 1], 1) - (weights[:, None] * found[:m] % p).sum(axis=0)) % p
    return found[d]


def combined(residues: dict[int, np.ndarray]) -> list[int]:
    """The whole numbers, of either sign, that leave these residues modulo each prime."""
    product = math.prod(residues)
    total = 0
    for p, values in residues.items():
        others = product // p
        total = total + values.astype(object) * (others * pow(others, -1, p))
    return [int(v) if 2 * v < product else int(v) - product for v in total % product]


def _scaled(coefficients: list[int], at: Fraction) -> tuple[list[int], int]:
    """Coefficients of the polynomial in steps of 1 / denominator, and ``at`` counted in these steps."""
    d, step = len(coefficients) - 1, at.denominator
    return [c * step ** (d - i) for i, c in enumerate(coefficients)], at.numerator


def roots_above(coefficients: list[int], at: Fraction) -> int:
    """How many roots are greater than ``at``, each as often as it occurs."""
    shifted, by = _scaled(coefficients, at)
    for start in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, start - 1, -1):
            shifted[i] += by * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def _sign(coefficients: list[int], at: Fraction) -> int:
    scaled, by = _scaled(coefficients, at)
    value = 0
    for c in reversed(scaled):
        value = value * by + c
    return (value > 0) - (value < 0)


def largest_roots(coefficients: list[int], count: int) -> list[Fraction]:
    """Up to ``count`` positive roots, the largest first, repeated ones as often as they occur."""
    top = Fraction(1 << max(1, -coefficients[-2]).bit_length())  # the sum of all roots is below
    roots = []
    for rank in range(1, min(count, roots_above(coefficients, Fraction(0))) + 1):
        low, high = Fraction(0), Fraction(math.ceil(roots[-1])) if roots else top
        above_low = above_high = upper = None
        while high - low > low / (1 << _BITS):
            middle = (low + high) / 2
            if above_low == rank and above_high == rank - 1:  # one root left: its sign tells
                upper = upper or _sign(coefficients, high)
                sign = _sign(coefficients, middle)
                low, high = (middle, high) if sign and sign != upper else (low, middle)
                continue
            above = roots_above(coefficients, middle)
            if above >= rank:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
    return roots
