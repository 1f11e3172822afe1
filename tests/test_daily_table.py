"""Loading arrival days into the daily table, on made-up feed rows."""

import datetime as dt

from feedsmith.plans import banking as bk
from feedsmith.plans import daily_table
from feedsmith.plans.daily_table import expire_personal_data, load_days, read_days


def _feed(spark, rows):
    made_up = [(dt.datetime(2024, 1, day, 12), (1, "M"), (person, "Ana", 30, 1.0), ("2024-01-01", 5.0)) for day, person in rows]
    return spark.createDataFrame(made_up, bk.FEED_SCHEMA)


def test_a_day_loaded_again_is_replaced_alone(spark, tmp_path):
    table = str(tmp_path / "feed")
    held = lambda: sorted((r.dia.day, r.ID_PERSONA) for r in read_days(spark, table).collect())
    assert held() == []
    load_days(_feed(spark, [(1, 10), (1, 10), (2, 20)]), table)
    load_days(_feed(spark, [(3, 30)]), table)
    assert held() == [(1, 10), (1, 10), (2, 20), (3, 30)]
    load_days(_feed(spark, [(2, 21), (2, 22)]), table)
    assert held() == [(1, 10), (1, 10), (2, 21), (2, 22), (3, 30)]
    # A load that stopped before it was complete.
    unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    read_days(spark, table).filter("ID_PERSONA = 10").write.options(**unmarked).partitionBy("dia").parquet(f"{table}/carga=z")
    assert held() == [(1, 10), (1, 10), (2, 21), (2, 22), (3, 30)]


def test_personal_data_of_inactive_cardholders_expires(spark, tmp_path):
    table, once, twice = (str(tmp_path / name) for name in ("feed", "once", "twice"))
    assert expire_personal_data(spark, table, str(tmp_path / "none")).count() == 0
    load_days(_feed(spark, [(1, 10), (1, 20), (1, 20), (1, None), (5, None), (5, 30), (11, 10)]), table)
    held = lambda df: sorted(((r.dia.day, r.ID_PERSONA, r.NOMBRE_PERSONA, r.EDAD, r.SALARIO, r.MONTO) for r in df.collect()), key=repr)
    person, nobody = ("Ana", 30, 1.0, 5.0), (None, None, None, None, 5.0)
    expected = [(1, 10, *person), (1, *nobody), (1, *nobody), (1, *nobody), (5, None, *person), (5, 30, *person), (11, 10, *person)]
    assert held(expire_personal_data(spark, table, once, days=6)) == sorted(expected, key=repr)
    assert held(expire_personal_data(spark, once, twice, days=6)) == sorted(expected, key=repr)


def test_expiry_joins_only_days_up_to_the_limit(spark, tmp_path, monkeypatch):
    table, kept, load = str(tmp_path / "feed"), [], daily_table._load
    # The limit is noon of day 5: cardholder 10 was seen just then, 20 a day too early.
    load_days(_feed(spark, [(1, 10), (1, 20), (5, 10), (5, None), (11, None), (11, 30), (11, 30)]), table)
    load_days(_feed(spark, [(4, 20), (4, None)]), table)
    monkeypatch.setattr(daily_table, "_load", lambda rows, to: kept.append(rows) or load(rows, to))
    got = expire_personal_data(spark, table, str(tmp_path / "expired"), days=6)
    assert sorted([(r.dia.day, r.ID_PERSONA) for r in got.collect()], key=repr) == sorted(
        [(1, 10), (1, None), (4, None), (4, None), (5, 10), (5, None), (11, None), (11, 30), (11, 30)], key=repr
    )
    assert {r.dia.day for r in got.filter("NOMBRE_PERSONA is null").collect()} == {1, 4}
    scans = [line for line in kept[0]._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line]
    assert len(scans) == 3 and all("PartitionFilters: [isnotnull(dia" in line for line in scans)
