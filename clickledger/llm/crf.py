"""Forward-backward for a linear-chain conditional random field (Lafferty et al., 2001) with two tags.

Each token is tagged as outside (0) or inside (1) a span. A tag sequence scores the ``emission`` of each inside
token, plus ``coupling`` for each pair of adjacent inside tokens. Any 2 x 2 transition matrix reduces to this form.
"""

from __future__ import annotations

import numpy as np

# Beyond these log odds a probability is 0 or 1 to machine precision. Clipping keeps products of odds from overflowing.
_MAX_LOG_ODDS = 40


def marginals(
    emission: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``P(y[t] = 1)`` and ``P(y[t-1] = 1, y[t] = 1)`` for each token of the concatenated sequences."""
    emission_odds = np.exp(emission.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition = np.full(len(emission) + 1, np.exp(coupling))
    transition[offsets] = 1
    ones = np.ones_like(emission_odds)
    forward = _scan_messages(emission_odds * transition[:-1], emission_odds, ones)
    backward = _scan_messages(
        (emission_odds * transition[1:])[::-1], emission_odds[::-1], ones
    )[::-1]
    message_product = forward * backward
    p_inside = message_product / (message_product + emission_odds)
    predecessor_odds = np.append(0, forward) * transition
    predecessor_odds[offsets] = 0
    return p_inside, p_inside * (predecessor_odds / (1 + predecessor_odds))[:-1]


def _scan_messages(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute the messages ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)`` as odds, with ``x[-1] = 0``.

    Two steps compose into one of the same form, so recursive halving solves the recurrence exactly in a
    logarithmic number of numpy calls. One very long text therefore costs the same as many short ones.
    """
    if len(a) <= 1:
        return b
    (a1, b1, c1), (a2, b2, c2) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
        a[1::2],
        b[1::2],
        c[1::2],
    )
    scale = 1 / (c2 * b1 + 1)
    x = np.empty(len(a))
    x[0] = b[0]
    x[1::2] = _scan_messages(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x
