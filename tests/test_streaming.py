"""Streaming jobs over small made-up arrival batches, against the batch rules."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feedsmith.plans import banking as bk
from feedsmith.session import new_folder
from feedsmith.streaming import feed_stream as fs
from feedsmith.streaming.bursts import current_bursts, stream_purchase_bursts


def _record(day, company, person, fecha, monto, name="Ana", age=35, salary=2000.0):
    # Made-up feed records: arrival stamp, merchant, cardholder, purchase.
    return (
        dt.datetime(2024, 1, day, 12, 0),
        (company, "Amazon" if company == 1 else f"M{company}"),
        (person, name, age, salary),
        (fecha, monto),
    )


BATCHES = [
    [_record(1, 1, 10, "2024-01-01", 600.0), _record(1, 2, 11, "2024-01-01", 50.0), _record(1, 1, 12, "2024-01-01", 700.0, name="Zoe")],
    # A re-sent copy, a late purchase and a second version of cardholder 12.
    [_record(5, 1, 10, "2024-01-01", 600.0), _record(5, 2, 11, "2023-12-20", 75.0), _record(5, 1, 12, "2024-01-04", 800.0, name="Al", age=0)],
]


def _land(spark):
    landing = new_folder(spark, "llegadas_prueba")
    for batch in BATCHES:
        spark.createDataFrame(batch, bk.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    return landing


def _all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], bk.FEED_SCHEMA)


def test_stream_clean_transactions_equals_batch(spark):
    landing = _land(spark)
    out = new_folder(spark, "tx_prueba")
    fs.stream_clean_transactions(fs.read_feed_stream(spark, landing), f"{out}/t", f"{out}/c")
    got = sorted(spark.read.parquet(f"{out}/t").collect())
    want = sorted(bk.clean_transactions(bk.model_transactions(bk.flatten_feed(_all_rows(spark)))).collect())
    assert got == want and len(got) == 5
    # A restart with the same checkpoint adds nothing.
    fs.stream_clean_transactions(fs.read_feed_stream(spark, landing), f"{out}/t", f"{out}/c")
    assert sorted(spark.read.parquet(f"{out}/t").collect()) == want


def test_state_has_no_more_parts_than_the_cluster_has_cores(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "90")
    try:
        out = new_folder(spark, "partes_prueba")
        fs.stream_clean_transactions(fs.read_feed_stream(spark, _land(spark)), f"{out}/t", f"{out}/c")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "90"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{out}/c/state/0")
    parts = {r[0] for r in files.select(F.regexp_extract("path", "/state/0/([0-9]+)/", 1)).distinct().collect()} - {""}
    assert 0 < len(parts) <= max(2, spark.sparkContext.defaultParallelism)


def test_upsert_drops_cardholder_whose_new_survivor_is_invalid(spark):
    landing = _land(spark)
    out = new_folder(spark, "upsert_prueba")
    fs.stream_upsert(fs.read_feed_stream(spark, landing), out, f"{out}/c", "persons")
    got = sorted(r.ID_PERSONA for r in fs.current_table(spark, out, "persons").collect())
    # Cardholder 12's second version ("Al", age 0) sorts first and is invalid.
    assert got == [10, 11]
    want = sorted(r.ID_PERSONA for r in bk.clean_persons(bk.model_persons(bk.flatten_feed(_all_rows(spark)))).collect())
    assert got == want


def test_stream_profile_counts_every_arrival(spark):
    landing = _land(spark)
    out = new_folder(spark, "perfil_prueba")
    fs.stream_profile_transactions(fs.read_feed_stream(spark, landing), f"{out}/p", f"{out}/c")
    got = {r.Metrica: r.Valor for r in fs.latest_version(spark, f"{out}/p").collect()}
    assert got["Total de registros"] == "6" and got["Rango de monto"] == "[0 - 800.0)"


def test_live_reports_follow_survivor_changes(spark):
    landing = _land(spark)
    out = new_folder(spark, "reportes_prueba")
    risk = spark.createDataFrame([(10, 0.5, 0.5, 0.5), (12, 0.1, 0.1, 0.1)], bk.RISK_SCHEMA)
    fs.stream_segment_reports(fs.read_feed_stream(spark, landing), risk, out, f"{out}/c")
    got = fs.current_reports(spark, out).select("REPORTE", "ID_PERSONA", "MONTO").collect()
    assert sorted(got) == [(1, 10, 600.0)]


def test_a_renamed_merchant_changes_reports_of_cardholders_outside_the_batch(spark):
    out, landing = new_folder(spark, "reportes_prueba"), new_folder(spark, "llegadas_prueba")
    risk = spark.createDataFrame([(p, 0.5, 0.5, 0.5) for p in (10, 11, 12)], bk.RISK_SCHEMA)
    named = lambda name, r: (r[0], (r[1][0], name), *r[2:])
    batches = [
        [_record(1, 1, 10, "2024-01-01", 600.0), named("Zeta", _record(1, 3, 11, "2024-01-01", 900.0))],
        [named("Amazon", _record(2, 3, 12, "2024-01-02", 5.0))],  # names cardholder 11's merchant
        [named("AAA", _record(3, 1, 12, "2024-01-03", 5.0))],  # takes the name from cardholder 10's
    ]
    seen = []
    for batch in batches:
        spark.createDataFrame(batch, bk.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        fs.stream_segment_reports(fs.read_feed_stream(spark, landing), risk, out, f"{out}/c")
        seen.append(sorted(r.ID_PERSONA for r in fs.current_reports(spark, out).collect()))
    assert seen == [[10], [10, 11], [11]]


def test_live_reports_work_out_only_buyers_at_the_report_merchant(spark):
    out, landing = new_folder(spark, "reportes_prueba"), new_folder(spark, "llegadas_prueba")
    risk = spark.createDataFrame([(p, 0.5, 0.5, 0.5) for p in range(10, 14)], bk.RISK_SCHEMA)
    elsewhere = [(r[0], (r[1][0], "Zeta"), *r[2:]) for r in (_record(1, 3, p, "2024-01-01", 900.0) for p in (11, 12, 13))]
    seen = []
    for batch in (elsewhere, [*elsewhere, _record(2, 1, 10, "2024-01-02", 600.0)]):
        spark.createDataFrame(batch, bk.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        fs.stream_segment_reports(fs.read_feed_stream(spark, landing), risk, out, f"{out}/c")
        seen.append([r.ID_PERSONA for r in fs.current_reports(spark, out).collect()])
    assert seen == [[], [10]]
    assert [r.ID_PERSONA for r in spark.read.parquet(f"{out}/reportes").collect()] == [10]


def test_compacted_survivor_log_reads_the_same(spark):
    landing = _land(spark)
    out = new_folder(spark, "compacta_prueba")
    fs.stream_upsert(fs.read_feed_stream(spark, landing), out, f"{out}/c", "companies")
    before = sorted(fs.current_table(spark, out, "companies", clean=False).collect())
    fs.compact_survivors(spark, out, "companies", upto_batch=0)
    assert sorted(fs.current_table(spark, out, "companies", clean=False).collect()) == before
    fs.compact_survivors(spark, out, "companies", upto_batch=1)
    assert sorted(fs.current_table(spark, out, "companies", clean=False).collect()) == before


def test_daily_totals_with_compaction_equal_batch_totals(spark):
    landing = _land(spark)
    out = new_folder(spark, "diario_prueba")
    fs.stream_merchant_daily_totals(fs.read_feed_stream(spark, landing), out, f"{out}/c")
    clean = bk.clean_transactions(bk.model_transactions(bk.flatten_feed(_all_rows(spark))))
    want = sorted(clean.groupBy("ID_EMPRESA", "FECHA").agg(F.count(F.lit(1)), F.sum("MONTO")).collect())
    assert sorted(fs.current_daily_totals(spark, out).collect()) == want
    fs.compact_daily_totals(spark, out, upto_batch=0)
    assert sorted(fs.current_daily_totals(spark, out).collect()) == want


def test_readers_skip_what_a_stopped_write_left(spark, tmp_path):
    folder = str(tmp_path / "tabla")
    unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(5).write.parquet(f"{folder}/version=1/attempt=b")
    spark.range(1).write.options(**unmarked).parquet(f"{folder}/version=1/attempt=a")
    spark.range(2).write.options(**unmarked).parquet(f"{folder}/version=2/attempt=a")
    assert fs.latest_version(spark, folder).count() == 5


def test_a_date_far_ahead_closes_no_day(spark):
    landing, out = new_folder(spark, "llegadas_prueba"), new_folder(spark, "ventana_prueba")
    batches = [[_record(1, 1, 10, "2024-01-01", 600.0), _record(1, 1, 11, "2124-01-01", 5.0)], [_record(2, 1, 12, "2024-01-02", 70.0)], [_record(20, 1, 13, "2024-01-20", 1.0)]]
    for batch in batches:
        spark.createDataFrame(batch, bk.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    fs.windowed_merchant_totals(fs.read_feed_stream(spark, landing), f"{out}/t", f"{out}/c")
    fs.stream_future_dated(fs.read_feed_stream(spark, landing), f"{out}/r", f"{out}/rc")
    assert sorted((str(r.dia), r.monto_total) for r in spark.read.parquet(f"{out}/t").collect()) == [("2024-01-01", 600.0), ("2024-01-02", 70.0)]
    assert [r.ID_PERSONA for r in spark.read.parquet(f"{out}/r").collect()] == [11]


def _purchases() -> list[tuple]:
    """Purchases of two cardholders within a few hours, made up for the test: some
    sent again, some at the same moment, one cardholder far busier."""
    pick, start = random.Random(5), dt.datetime(2024, 3, 1, 23, 0)
    rows = []
    for _ in range(160):
        at = start + dt.timedelta(minutes=pick.choice([5, 7.5, 10]) * pick.randrange(40))
        person = pick.choice([1, 1, 1, 2, None])
        rows.append((at, (pick.choice([7, 8, None]), "M"), (person, "Ana", 30, 1.0), (pick.choice(["2024-03-01", None]), pick.choice([0.1, 0.2, 5.0, -1.0]))))
    return sorted(rows, key=lambda r: r[0])


@pytest.mark.parametrize("size", [160, 13])
def test_bursts_do_not_depend_on_batches(spark, size):
    rows = _purchases()
    landing, out = new_folder(spark, "compras_prueba"), new_folder(spark, "alertas_prueba")
    for k in range(0, len(rows), size):
        spark.createDataFrame(rows[k : k + size], bk.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):  # a restart adds nothing
        stream_purchase_bursts(fs.read_feed_stream(spark, landing), f"{out}/t", f"{out}/c")
    found = {tuple(r)[:4]: r.monto_total for r in current_bursts(spark, f"{out}/t").collect()}
    valid = [(at, p[0], e[0], *t) for at, e, p, t in rows if p[0] and e[0] and t[1] >= 0]
    expected = {}
    for now, person in {r[:2] for r in valid}:
        bought = {r[2:] for r in valid if r[1] == person and now - dt.timedelta(minutes=30) < r[0] <= now}
        if len(bought) >= 3:
            expected[person, now, len(bought), len({b[0] for b in bought})] = pytest.approx(sum(b[2] for b in bought))
    assert found == expected and len(expected) > 20


def test_stream_of_blank_lines_gives_no_rows(spark):
    landing, out = new_folder(spark, "lineas_en_blanco"), new_folder(spark, "ingesta_en_blanco")
    spark.createDataFrame([(1, " ", "a.json")], fs.LINES_SCHEMA).write.partitionBy("file_name").parquet(landing)
    fs.stream_feed_json_ingest(fs.read_lines_stream(spark, landing), out, f"{out}/c")
    assert fs.ingested_rows(spark, out).count() == fs.quarantined_lines(spark, out).count() == 0
