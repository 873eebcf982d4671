"""A set of hashes as a bitmap of fixed size, for questions that every task asks.

The bitmap stays small however many hashes there are. Two hashes may share a bit, so a hash can be found that was not put
in; one that was put in is always found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 20  # bits in one row on the way to the driver


def bitmap(hashes: DataFrame, bits: int = 27) -> np.ndarray:
    """A bitmap of two to the power of ``bits`` bits for the column ``hash`` of ``hashes``."""

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(BLOCK, np.uint8)
        marks[block["bit"]] = 1
        return pd.DataFrame({"block": block["block"].iloc[:1], "packed": [np.packbits(marks, bitorder="little").tobytes()]})

    at = F.shiftrightunsigned("hash", 64 - bits)
    rows = hashes.select(F.floor(at / BLOCK).alias("block"), (at % BLOCK).alias("bit")).distinct().groupBy("block").applyInPandas(
        pack, "block long, packed binary")
    whole = np.zeros(1 << (bits - 3), np.uint8)
    for row in rows.collect():  # never more than the bitmap
        at = row["block"] * BLOCK // 8
        whole[at:at + BLOCK // 8] = np.frombuffer(row["packed"], np.uint8)
    return whole


def found(whole: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (unsigned) is in the bitmap."""
    bit = hashes >> np.uint64(65 - len(whole).bit_length() - 3)
    return (whole[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
