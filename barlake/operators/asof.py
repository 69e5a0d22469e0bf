"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.ordered import last_before, scan_in_time


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance_us: int | None = None,
    **scan_options: int,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp, within ``tolerance_us``.

    Both sides must have ``epoch_us`` and ``seq``. Timestamp ties on the right are broken by the highest ``seq``. Right
    columns are prefixed with ``match_`` and are null for unmatched rows. Instead of generating candidate pairs, the
    two sides are unioned, sorted and scanned in time slices, so a hot key is spread across many tasks.
    ``scan_options`` is passed to ``scan_in_time``. Each side is read more than once, so materialize expensive inputs.
    """
    right_aliases = {
        name: f"match_{name}" for name in right.columns if name not in keys
    }
    has_join_keys = reduce(
        and_, [F.col(name).isNotNull() for name in [*keys, "epoch_us"]]
    )
    candidates = right.select(
        *keys,
        "epoch_us",
        "seq",
        F.struct(*right_aliases).alias("_offer"),
        F.lit(False).alias("_asks"),
    )
    unioned = (
        left.withColumn("_asks", F.lit(True))
        .unionByName(candidates, allowMissingColumns=True)
        .filter(has_join_keys)
    )

    order = ["epoch_us", "_asks", "seq"]
    scanned_left = scan_in_time(
        unioned, keys, order, **scan_options, _latest=last_before("_offer")
    ).filter("_asks")
    latest = F.col("_latest")
    if tolerance_us is not None:
        latest = F.when(F.col("epoch_us") - latest["epoch_us"] <= tolerance_us, latest)
    joined = scanned_left.select(
        *left.columns,
        *[latest[name].alias(alias) for name, alias in right_aliases.items()],
    )
    return joined.unionByName(left.filter(~has_join_keys), allowMissingColumns=True)
