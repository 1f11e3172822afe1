"""Alerts for cardholders who make many purchases in a short time.

Each state follows a share of the cardholders for one stretch of time and
remembers only the purchases that can still matter. Many cardholders share one
because Spark calls Python once per state; time is cut up so that the records
of a very busy cardholder in one batch are spread over several tasks. A state
is dropped when its time has passed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from decimal import Decimal
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedsmith.plans import banking as bk
from feedsmith.streaming.feed_stream import run_stream

ALERTS = "ID_PERSONA BIGINT, RECIBIDO TIMESTAMP, compras BIGINT, comercios BIGINT, monto_total DOUBLE"
SEEN = "persona ARRAY<BIGINT>, micros ARRAY<BIGINT>, empresa ARRAY<BIGINT>, fecha ARRAY<STRING>, monto ARRAY<DOUBLE>"


def bursts(seen: list[tuple], span: int, least: int) -> Iterator[tuple[int, int, int, float]]:
    """``moment, purchases, merchants, amount`` for each moment of ``seen`` at which at
    least ``least`` different purchases lie within the last ``span`` microseconds.

    ``seen`` holds ``(moment, merchant, date, amount)`` in order of the moment.
    """
    bought, merchants, total = Counter(), Counter(), Decimal(0)
    first = 0
    for k, (now, *purchase) in enumerate(seen):
        purchase = tuple(purchase)
        if not bought[purchase]:
            merchants[purchase[0]] += 1
            total += Decimal(repr(float(purchase[2])))
        bought[purchase] += 1
        while seen[first][0] <= now - span:
            old = tuple(seen[first][1:])
            bought[old] -= 1
            if not bought[old]:
                del bought[old]
                merchants[old[0]] -= 1
                total -= Decimal(repr(float(old[2])))
                if not merchants[old[0]]:
                    del merchants[old[0]]
            first += 1
        if len(bought) >= least and (k + 1 == len(seen) or seen[k + 1][0] != now):
            yield now, len(bought), len(merchants), float(total)


def stream_purchase_bursts(
    feed: DataFrame, out: str, checkpoint: str, purchases: int = 3, minutes: int = 30, shares: int = 8, hours: int = 24, until_done: bool = True
) -> StreamingQuery:
    """Write an alert for each moment at which a cardholder's valid records of the last
    ``minutes`` hold at least ``purchases`` different purchases.

    The feed must arrive in order of RECIBIDO. Alerts are written with the batch
    that completes them. If later records have the same moment, the alert is
    written again with the greater counts; ``current_bursts`` reads the last word.
    Cardholders are dealt over ``shares`` states for every ``hours``; a large
    feed wants as many shares as the cluster has cores, and a checkpoint is
    bound to the numbers it started with.
    """
    span, stretch = minutes * 60_000_000, hours * 3_600_000_000
    flat = feed.select("RECIBIDO", *[F.col(p) for p in bk.FLAT_PATHS])
    valid = flat.filter(bk.passes_all(bk.transaction_checks())).withWatermark("RECIBIDO", "0 seconds")
    micros = F.unix_micros("RECIBIDO")
    # A purchase also matters to the next stretch if its last moments reach there.
    stretches = F.array_distinct(F.array(F.floor(micros / stretch), F.floor((micros + (span - 1)) / stretch)))
    share = F.pmod(F.xxhash64("ID_PERSONA"), F.lit(shares)).alias("share")
    rows = valid.select(share, F.explode(stretches).alias("stretch"), "RECIBIDO", "ID_PERSONA", micros.alias("micros"), "ID_EMPRESA", "FECHA", "MONTO")

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        start = int(key[1]) * stretch
        fresh = [r for b in batches for r in zip(*(b[c].tolist() for c in ("ID_PERSONA", "micros", "ID_EMPRESA")), b.FECHA.where(b.FECHA.notna(), None).tolist(), b.MONTO.tolist(), strict=True)]
        first = {}
        for person, at, *_ in fresh:
            first[person] = min(at, first.get(person, at))
        known = list(zip(*state.get, strict=True)) if state.exists else []
        seen = sorted({*known, *fresh}, key=lambda r: r[:2])
        found = [
            (person, *alert)
            for person, own in groupby(seen, key=lambda r: r[0])
            if person in first
            for alert in bursts([r[1:] for r in own], span, purchases)
            if alert[0] >= max(first[person], start)
        ]
        last = max(r[1] for r in seen)
        state.update(tuple(list(c) for c in zip(*(r for r in seen if r[1] > last - span), strict=True)))
        state.setTimeoutTimestamp(max((start + stretch) // 1000, state.getCurrentWatermarkMs()) + 1)
        if found:
            alerts = pd.DataFrame(found, columns=["ID_PERSONA", "RECIBIDO", "compras", "comercios", "monto_total"])
            yield alerts.assign(RECIBIDO=pd.to_datetime(alerts.RECIBIDO, unit="us", utc=True))

    alerts = rows.groupBy("share", "stretch").applyInPandasWithState(follow, ALERTS, SEEN, "append", GroupStateTimeout.EventTimeTimeout)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", out)
    return run_stream(writer, until_done, stateful=True)


def current_bursts(spark: SparkSession, out: str) -> DataFrame:
    """One alert per cardholder and moment; counts only grow as records arrive."""
    last = F.max(F.struct("compras", "comercios", "monto_total")).alias("a")
    return spark.read.schema(ALERTS).parquet(out).groupBy("ID_PERSONA", "RECIBIDO").agg(last).select("ID_PERSONA", "RECIBIDO", "a.*")
