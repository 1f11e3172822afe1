"""How many members groups share, estimated from sketches.

Each group's distinct members are summed up in a theta sketch of bounded size.
Sketches can be intersected, so no member's groups are ever paired with each
other, however many groups the member belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sketch keeps up to 2^14 members and is exact up to there.
OVERLAP_LG_K = 14


def shared_members(df: DataFrame, group: str, member: str, chosen: Column, lg_k: int = OVERLAP_LG_K) -> DataFrame:
    """Members of each group, and how many of them also occur in the rows that ``chosen`` holds for.

    Returns ``group, miembros, compartidos``. With ``k = 2 ** lg_k``, ``miembros`` has a
    relative standard error of ``1 / sqrt(k)``, and ``compartidos`` one of about
    ``sqrt(members of either / (members of both * k))``. Null members don't count, and null is a
    group like any other.
    """
    sketch = F.theta_sketch_agg(member, lg_k)
    size = lambda s: F.coalesce(F.theta_sketch_estimate(s), F.lit(0))
    sketches = df.groupBy(group).agg(sketch.alias("_of_group"))
    # One sketch of at most 8 * 2 ** lg_k bytes.
    of_chosen = F.lit(df.filter(chosen).agg(sketch).first()[0])
    return sketches.select(
        group, size(F.col("_of_group")).alias("miembros"), size(F.theta_intersection("_of_group", of_chosen)).alias("compartidos")
    )
