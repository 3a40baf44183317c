"""Vectorized trailing-frame indicators of one series segment.

Input: bars of one series in bucket order (``k`` unique, ascending) with
their closes, sums and point counts.  The frame of the bar at ``k`` is the
bars in ``k-N+1 .. k``.  Every indicator is computed for every bar with
numpy in O(rows x N) at most:

* sums over a frame (sums, counts, up and down moves) are summed directly
  over the frame's rows, gathered for blocks of rows, so a move sum is zero
  exactly when the frame has no move of that sign;
* the population deviation is a two-pass mean/variance over each frame;
* the EMA uses the positional recurrence R_j = w R_(j-1) + x_j, so a frame
  is (R_j - w^n R_(a-1)) / (D_j - w^n D_(a-1)); the subtracted part only
  ever removes older, smaller-weighted terms.
"""

from __future__ import annotations

import math
from decimal import ROUND_CEILING, Decimal

import numpy as np

# Frames are gathered for this many rows at a time, bounding memory.
BLOCK_ROWS = 2048

NAMES = [
    "SUM_MOVEMENT_COUNT", "SIMPLE_MOVING_AVERAGE", "EXPONENTIAL_MOVING_AVERAGE", "STANDARD_DEVIATION",
    "BB_UPPER_BAND_SMA", "BB_MIDDLE_BAND_SMA", "BB_BOTTOM_BAND_SMA", "BB_UPPER_BAND_EMA",
    "BB_MIDDLE_BAND_EMA", "BB_BOTTOM_BAND_EMA", "SUM_UP_MOVEMENT", "SUM_DOWN_MOVEMENT",
    "ABS_MOVING_AVERAGE_GAIN", "ABS_MOVING_AVERAGE_LOSS", "RELATIVE_STRENGTH",
    "RELATIVE_STRENGTH_INDICATOR", "LOG_RTN",
]


def _exact_ceil_ratio(num: float, den: float) -> float:
    if not (math.isfinite(num) and math.isfinite(den)):
        return math.nan
    ratio = Decimal(repr(num)) / Decimal(repr(den))
    if abs(ratio) < 10**15:  # beyond, a double has no ninth decimal
        ratio = ratio.quantize(Decimal("1e-9"), rounding=ROUND_CEILING)
    return float(ratio)


def log_returns(last: np.ndarray, prev: np.ndarray, ok: np.ndarray) -> np.ndarray:
    """ln|last/prev| with the ratio rounded toward +inf at 9 decimals; 0
    where not ``ok``, where either is 0 or the result is not finite.  The
    ratio is taken in doubles and re-done exactly only near a grid point."""
    out = np.zeros(len(last))
    use = ok & (last != 0) & (prev != 0)
    if not use.any():
        return out
    idx = np.nonzero(use)[0]
    with np.errstate(all="ignore"):
        q = last[idx] / prev[idx]
        t = q * 1e9
        g = np.round(t)
        near = np.abs(t - g) <= np.abs(t) * 4e-16 + 1e-6
        r = np.ceil(t) / 1e9
    for i in np.nonzero(near | ~np.isfinite(t))[0]:
        j = idx[i]
        r[i] = _exact_ceil_ratio(float(last[j]), float(prev[j]))
    with np.errstate(all="ignore"):
        lr = np.log(np.abs(r))
    lr[~np.isfinite(lr)] = 0.0
    out[idx] = lr
    return out


def group_numbers(keys) -> np.ndarray:
    """0, 1, 2, ... for each run of equal rows of a pandas frame; nulls are equal."""
    new = np.zeros(len(keys), dtype=bool)
    for name in keys.columns:
        codes = keys[name].factorize()[0]  # nulls are -1
        new[1:] |= codes[1:] != codes[:-1]
    return np.cumsum(new)


def joined_buckets(k: np.ndarray, group: np.ndarray, n_steps: int) -> np.ndarray:
    """Buckets of several series, one after the other, renumbered so that no
    frame reaches from one into the next; distances within a series stay, up
    to the length of a frame."""
    step = np.minimum(np.diff(k, prepend=k[:1]), n_steps)
    step[1:][group[1:] != group[:-1]] = n_steps
    return np.cumsum(step)


def frame_indicators(k: np.ndarray, last: np.ndarray, sums: np.ndarray, counts: np.ndarray,
                     n_steps: int, alpha: float, factor: float) -> dict[str, np.ndarray]:
    m = len(k)
    k = k.astype(np.int64)
    last = last.astype(np.float64)
    a = np.searchsorted(k, k - (n_steps - 1), side="left")  # first row of each frame
    j = np.arange(m)
    n = j - a + 1

    pos = np.concatenate(([0.0], np.where(np.diff(last) > 0, np.diff(last), 0.0)))
    neg = np.concatenate(([0.0], np.where(np.diff(last) < 0, np.diff(last), 0.0)))
    sum_sums = np.empty(m)
    up = np.empty(m)
    down = np.empty(m)
    sd = np.empty(m)
    ema = np.empty(m)
    sums = sums.astype(np.float64)
    totals = np.concatenate(([0], np.cumsum(counts.astype(np.int64))))  # whole numbers, so differences are exact
    sum_counts = totals[j + 1] - totals[a]
    for lo_row in range(0, m, BLOCK_ROWS):
        rows = np.arange(lo_row, min(m, lo_row + BLOCK_ROWS))
        offsets = np.arange(n[rows].max())  # as wide as the longest frame among them
        weights = (1.0 - alpha) ** offsets
        idx = rows[:, None] - offsets[None, :]
        inside = idx >= a[rows][:, None]
        idx = np.where(inside, idx, 0)
        sum_sums[rows] = np.where(inside, sums[idx], 0.0).sum(axis=1)
        # a move at row i belongs to the frame when a_j + 1 <= i <= j
        moves = inside & (idx > a[rows][:, None])
        up[rows] = np.where(moves, pos[idx], 0.0).sum(axis=1)
        down[rows] = np.where(moves, neg[idx], 0.0).sum(axis=1)
        x = np.where(inside, last[idx], 0.0)
        # Summed within the frame: what lies before it leaves no rounding error.
        ema[rows] = (x * weights).sum(axis=1) / np.cumsum(weights)[n[rows] - 1]
        # From the frame's first close, so equal closes have no deviation at all.
        off = np.where(inside, last[idx] - last[a[rows]][:, None], 0.0)
        dev = np.where(inside, off - (off.sum(axis=1) / n[rows])[:, None], 0.0)
        sd[rows] = np.sqrt((dev * dev).sum(axis=1) / n[rows])
    sd[n == 1] = 0.0
    sma = sum_sums / sum_counts

    gain = up / n
    loss = np.abs(down) / n
    flat = (gain == 0) & (loss == 0)
    only_loss = (gain == 0) & (loss > 0)
    only_gain = (gain > 0) & (loss == 0)
    with np.errstate(all="ignore"):
        rs_mid = gain / loss
        rsi_mid = 100.0 - 100.0 / (1.0 + rs_mid)
    rs = np.where(flat, 0.0, np.where(only_loss, 100.0, np.where(only_gain, 0.0, rs_mid)))
    rsi = np.where(flat, 0.0, np.where(only_loss, 0.0, np.where(only_gain, 100.0, rsi_mid)))

    prev = np.concatenate(([0.0], last[:-1]))
    has_prev = (j > 0) & (n > 1)
    lr = log_returns(last, prev, has_prev)
    return {
        "SUM_MOVEMENT_COUNT": n.astype(np.int64), "SIMPLE_MOVING_AVERAGE": sma, "EXPONENTIAL_MOVING_AVERAGE": ema,
        "STANDARD_DEVIATION": sd, "BB_UPPER_BAND_SMA": sma + factor * sd, "BB_MIDDLE_BAND_SMA": sma,
        "BB_BOTTOM_BAND_SMA": sma - factor * sd, "BB_UPPER_BAND_EMA": ema + factor * sd,
        "BB_MIDDLE_BAND_EMA": ema, "BB_BOTTOM_BAND_EMA": ema - factor * sd, "SUM_UP_MOVEMENT": up,
        "SUM_DOWN_MOVEMENT": down, "ABS_MOVING_AVERAGE_GAIN": gain, "ABS_MOVING_AVERAGE_LOSS": loss,
        "RELATIVE_STRENGTH": rs, "RELATIVE_STRENGTH_INDICATOR": rsi, "LOG_RTN": lr,
    }
