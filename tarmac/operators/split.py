"""Train/test splits as a side column: a per-row random draw, or a content hash.

Both are projections, so no data moves; the sides are two filters of one table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.cleaning import require_fraction
from tarmac.schema import LABEL, MODEL_COLUMNS

SPLIT_SEED = 42
SIDE = "side"


def random_side(t: float, seed: int = SPLIT_SEED) -> Column:
    """'test' with probability t, independently per row (repeats included), else 'train'."""
    require_fraction(t)
    return F.when(F.rand(seed) < F.lit(t), F.lit("test")).otherwise(F.lit("train"))


def content_hash(columns: list[str], seed: int = SPLIT_SEED) -> Column:
    """Eight hexadecimal digits fixed by the row's content and the seed.

    They are the first of the MD5 of the text '<seed>:' followed by the columns joined by '|'.
    """
    text = F.concat(F.lit(f"{seed}:"), F.concat_ws("|", *[F.col(c).cast("string") for c in columns]))
    return F.substring(F.md5(text), 1, 8)


def content_hash_unit(columns: list[str], seed: int = SPLIT_SEED) -> Column:
    """The content hash as a number in [0, 1): its digits, read as an unsigned number, divided by 2^32."""
    return F.conv(content_hash(columns, seed), 16, 10).cast("bigint") / F.lit(4294967296.0)


# The columns a keyed split hashes: every model column except the label.
KEY_COLUMNS = [c for c in MODEL_COLUMNS if c != LABEL]


def keyed_side(t: float, seed: int = SPLIT_SEED, columns: list[str] = KEY_COLUMNS) -> Column:
    """'test' when the content hash, as a number in [0, 1), lies below t; equal rows share a side on every rerun."""
    # Digits of equal length are ordered as their numbers are, so they need not be converted.
    last = f"{math.ceil(require_fraction(t) * 2**32) - 1:08x}"
    return F.when(content_hash(columns, seed) <= F.lit(last), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, t: float = 0.3, seed: int = SPLIT_SEED, keyed: bool = False) -> DataFrame:
    """`df` with a side column ('train' or 'test'); dropping it gives back `df`."""
    side = keyed_side(t, seed) if keyed else random_side(t, seed)
    return df.withColumn(SIDE, side)


def sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = df.where(F.col(SIDE) == "train").drop(SIDE)
    test = df.where(F.col(SIDE) == "test").drop(SIDE)
    return train, test
