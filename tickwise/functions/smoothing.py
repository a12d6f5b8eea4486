"""Exponential smoothing as built-in window aggregates.

Both smoothers of the indicators are the linear recurrence
``S[i] = r * S[i-1] + z[i]``. Spark has no recursive aggregate, so the sum
``S[i] = sum_k r^k z[i-k]`` is evaluated in sub-blocks of 256 rows:

* within a sub-block, ``local = r^j * running_sum(z * r^-j)`` (j is the row's
  offset in the sub-block, small enough that ``r^-j`` cannot overflow);
* the carry into a sub-block adds up the end values of the previous sub-blocks,
  each decayed by ``r^256`` a sub-block; those further back than ``reach`` weigh
  less than ``tol`` and are left out. The decay depends on the distance, so ends
  are weighted within runs of ``reach`` sub-blocks, of which a frame meets two at
  most, and each run's plain sum is decayed as a whole. All rows of a sub-block
  share one frame, hence one carry;
* ``S = local + r^(j+1) * carry``.

The sum starts at the first row of the (symbol, block) partition. Blocks after
the first carry a halo long enough (:func:`history_rows`) that the omitted
older terms weigh less than ``tol`` relative to the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tickwise.operators.series import POS, SUB, SUB_BLOCK_ROWS, carry_window, sub_block_window

TOLERANCE = 1e-18


def history_rows(r: float, tol: float = TOLERANCE) -> int:
    """Rows after which a term's weight ``r^k`` falls below ``tol``."""
    if r <= 0.0:
        return 1
    return int(math.ceil(math.log(tol) / math.log(r)))


def carry_reach(r: float, tol: float = TOLERANCE) -> int:
    return max(1, int(math.ceil(history_rows(r, tol) / SUB_BLOCK_ROWS)) + 1)


def sub_block_sum(z: Column, r: float, group_cols: list[str]) -> Column:
    """Step 1: the recurrence restarted at each sub-block."""
    if r == 0.0:
        return z
    j = (F.col(POS) - F.col(SUB) * SUB_BLOCK_ROWS).cast("double")
    w = sub_block_window(group_cols).rowsBetween(Window.unboundedPreceding, 0)
    return F.pow(F.lit(r), j) * F.sum(z * F.pow(F.lit(r), -j)).over(w)


def with_carry(local: Column, r: float, group_cols: list[str], tol: float = TOLERANCE) -> Column:
    """Step 2: add the decayed contribution of earlier sub-blocks to ``local``.

    ``local`` must be a column computed by :func:`sub_block_sum` in an earlier
    projection (window aggregates do not nest).
    """
    if r == 0.0:
        return local
    j = (F.col(POS) - F.col(SUB) * SUB_BLOCK_ROWS).cast("double")
    reach = carry_reach(r, tol)
    frame, decay = carry_window(group_cols, reach), r ** SUB_BLOCK_ROWS
    power = lambda k: F.pow(F.lit(decay), k.cast("double"))
    weighted = F.when(j == SUB_BLOCK_ROWS - 1, local * power(-(F.col(SUB) % reach)))
    odd = F.floor(F.col(SUB) / reach) % 2 == 1
    sums = [F.coalesce(F.sum(F.when(side, weighted)).over(frame), F.lit(0.0)) for side in (~odd, odd)]
    last = F.col(SUB) - 1
    last_odd = F.floor(last / reach) % 2 == 1
    near, far = F.when(last_odd, sums[1]).otherwise(sums[0]), F.when(last_odd, sums[0]).otherwise(sums[1])
    carry = F.when(last >= 0, power(last % reach) * (near + F.lit(decay ** reach) * far)).otherwise(0.0)
    return local + F.pow(F.lit(r), j + 1) * carry
