"""Sets of hashes in a bit table of fixed size, small enough to send to every task.

A lookup finds every member; it may also find others, more of them as the table fills. So
it serves to leave out rows that cannot matter, before an exact step.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def share_members(hashes: DataFrame, bits: int) -> Broadcast:
    """The set of the only column of ``hashes`` (long), in a table of ``2 ** bits`` bits."""
    place = F.col(hashes.columns[0]).bitwiseAND((1 << bits) - 1)
    rows = hashes.select(F.shiftright(place, 6).cast("int").alias("at"), F.expr("1L").alias("one"), place.bitwiseAND(63).cast("int").alias("bit"))
    found = rows.groupBy("at").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("held")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[found["at"].to_numpy()] = found["held"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(table.view(np.uint8))


def is_member(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the set; those that are not found are not."""
    place = hashes & np.uint64(8 * len(table) - 1)
    return (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
