"""Edge cases of the cleaning, scoring, profile and layout rules on small
hand-made tables (all names and values are made up for the tests)."""

import math

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.functions import parse_number, truncate_to_int
from feedsmith.operators import joins, layout, model, profile, rules, score
from feedsmith.operators.score import scalar_udf
from feedsmith.plans import banking as bk
from feedsmith.plans import jobs, pipelines
from feedsmith.sources.files import read_table

PERSONS = "ID_PERSONA BIGINT, NOMBRE_PERSONA STRING, EDAD BIGINT, SALARIO DOUBLE"
TX = "ID_PERSONA BIGINT, ID_EMPRESA BIGINT, FECHA STRING, MONTO DOUBLE"


def test_dedup_first_then_validate(spark):
    # Same person twice, ages 0 and 35: age 0 sorts first, survives, and fails.
    p = spark.createDataFrame([(1, "Ana", 0, 2000.0), (1, "Ana", 35, 2000.0)], PERSONS)
    assert bk.clean_persons(p).count() == 0
    # Ages null and 35: nulls sort last, so 35 survives and is kept.
    p = spark.createDataFrame([(1, "Ana", None, 2000.0), (1, "Ana", 35, 2000.0)], PERSONS)
    assert [r.EDAD for r in bk.clean_persons(p).collect()] == [35]


def test_survivor_code_point_order_and_null_key(spark):
    p = spark.createDataFrame(
        [(1, "ana", 30, 1.0), (1, "Ana", 40, 1.0), (1, None, 20, 1.0), (None, "Zoe", 30, 1.0), (None, "Bea", 30, 1.0)],
        PERSONS,
    )
    got = {r.ID_PERSONA: r.NOMBRE_PERSONA for r in bk.dedup_persons(p).collect()}
    assert got == {1: "Ana", None: "Bea"}


def test_age_bounds(spark):
    p = spark.createDataFrame([(i, "X", a, 1000.0) for i, a in enumerate([0, 1, 59, 60, None])], PERSONS)
    assert sorted(r.EDAD for r in bk.clean_persons(p).collect()) == [1, 59]


def test_amount_bounds_and_exact_duplicates(spark):
    amounts = [-1.0, 0.0, 100000.0, 100001.0, None, float("nan")]
    tx = spark.createDataFrame([(1, 2, "2024-01-01", a) for a in amounts] + [(1, 2, None, 5.0), (1, 2, None, 5.0)], TX)
    got = sorted((r.FECHA or "", r.MONTO) for r in bk.clean_transactions(tx).collect())
    assert got == [("", 5.0), ("2024-01-01", 0.0), ("2024-01-01", 100000.0)]


def test_reject_reasons_cover_the_rest(spark):
    tx = spark.createDataFrame(
        [(None, None, "d", 1.0), (1, None, "d", -3.0), (1, 2, "d", None), (1, 2, "d", 5.0)], TX
    )
    reasons = sorted(r.MOTIVO for r in bk.reject_transactions(tx).collect())
    assert reasons == ["ID_EMPRESA nulo", "ID_PERSONA nulo", "MONTO fuera de rango"]
    assert bk.reject_transactions(tx).count() + bk.valid_transactions(tx).count() == tx.count()


def test_risk_join_multiplies_and_drops(spark):
    wide_in = spark.createDataFrame([(1, "A", 30, 2000.0, 9, "M", "d", 600.0), (2, "B", 30, 2000.0, 9, "M", "d", 600.0)],
                                    "ID_PERSONA BIGINT, NOMBRE_PERSONA STRING, EDAD BIGINT, SALARIO DOUBLE, ID_EMPRESA BIGINT, NOMBRE_EMPRESA STRING, FECHA STRING, MONTO DOUBLE")
    scored = spark.createDataFrame([(1, 0.2), (1, 0.3)], "ID_CLIENTE BIGINT, RIESGO_PONDERADO DOUBLE")
    out = bk.join_risk(wide_in, scored).collect()
    assert sorted(r.RIESGO_PONDERADO for r in out) == [0.2, 0.3]
    assert {r.ID_PERSONA for r in out} == {1}


def test_duplicate_total(spark):
    df = spark.createDataFrame([(k,) for k in [1, 1, 1, 2, None, None]], "ID_PERSONA BIGINT")
    assert bk.duplicate_person_total(df).first()[0] == 5
    df = spark.createDataFrame([(1,), (2,)], "ID_PERSONA BIGINT")
    assert bk.duplicate_person_total(df).first()[0] == 0


def _metrics(df):
    return {r.Metrica: r.Valor for r in df.collect()}


def test_transaction_profile_texts(spark):
    tx = spark.createDataFrame([(1, 2, "d", -5.0), (None, 2, None, 900.0), (1, None, "d", 1.0e7)], TX)
    m = _metrics(bk.profile_transactions(tx))
    assert m["Rango de monto"] == "[0 - 1.0E7)"
    assert m["Monto mínimo"] == "-5.0" and m["Monto máximo"] == "1.0E7"
    assert (m["Total de registros"], m["ID_PERSONA nulos"], m["ID_EMPRESA nulos"], m["Fechas nulas"]) == ("3", "1", "1", "1")


def test_profiles_on_empty_input(spark):
    m = _metrics(bk.profile_transactions(spark.createDataFrame([], TX)))
    assert m["Total de registros"] == "0" and m["ID_PERSONA nulos"] == "0"
    assert m["Monto mínimo"] is None and m["Rango de monto"] == "[0 - 0.0)"
    m = _metrics(bk.profile_persons(spark.createDataFrame([], PERSONS)))
    assert m["Rango de salario"] == "[0 - 0.0]" and m["Rango de edad"] == "[0 - 0]"
    assert m["Total registros duplicados"] == "0"


def test_risk_profile_truncates(spark):
    risk = spark.createDataFrame([(1, 0.1, -0.1, 1.5), (2, 0.9, None, 10.0)], bk.RISK_SCHEMA)
    m = _metrics(bk.profile_risk(risk))
    assert m["Rango Riesgo Central 1"] == "[0 - 0]"
    assert m["Rango Riesgo Central 2"] == "[0 - 0]"
    assert m["Rango Riesgo Central 3"] == "[1 - 10]"


def test_truncate_to_int(spark):
    df = spark.createDataFrame([(0.9,), (-0.9,), (float("nan"),), (1e12,)], "x DOUBLE")
    assert [r[0] for r in df.select(truncate_to_int("x")).collect()] == [0, 0, None, None]


def test_weighted_risk_rounding_and_nulls(spark):
    risk = spark.createDataFrame([(1, 0.25, 0.25, 0.25), (2, 0.75, 0.75, 0.75), (3, 0.35, 0.35, 0.35), (4, 0.5, None, 0.5)], bk.RISK_SCHEMA)
    got = {r.ID_CLIENTE: r.RIESGO_PONDERADO for r in bk.weighted_risk(risk).collect()}
    assert got == {1: 0.2, 2: 0.8, 3: 0.4, 4: None}
    user = scalar_udf(risk, "RIESGO_PONDERADO", jobs.weighted_risk_formula(), bk.RISK_COLUMNS[1:])
    assert {r.ID_CLIENTE: r.RIESGO_PONDERADO for r in user.collect()} == got


def test_number_text(spark):
    texts = ["1000.5", "999", "x", "1000", "1000.0", " 1200 ", "1.234e+03", "1.234,50", "", None, "-", "N/A"]
    df = spark.createDataFrame([(t,) for t in texts], "ventas STRING")
    kept = [r.ventas for r in rules.filter_threshold(df, "ventas", 1000).collect()]
    assert kept == ["1000.5", " 1200 ", "1.234e+03"]
    assert df.select(parse_number("ventas")).count() == len(texts)


def test_conform_schema_rejects_missing_column(spark):
    df = spark.createDataFrame([(1, "a")], "id_persona BIGINT, nombre_persona STRING")
    record = T.StructType([T.StructField("ID_PERSONA", T.LongType()), T.StructField("EDAD", T.IntegerType())])
    with pytest.raises(ValueError):
        model.conform_schema(df, record)


def test_short_key_lists_filter_like_long_ones(spark, monkeypatch):
    fact = spark.range(100).select((F.col("id") % 10).alias("k"), "id")
    keys = spark.createDataFrame([(1,), (1,), (4,), (None,)], "k BIGINT")
    listed = sorted(joins.keep_listed(fact, keys, "k").collect())
    monkeypatch.setattr(joins, "LISTED_KEYS", 1)
    assert listed == sorted(joins.keep_listed(fact, keys, "k").collect())
    assert len(listed) == 20


def test_user_function_equals_the_native_score(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1.0, 1.0), (2, nan, 1.0, 1.0), (3, inf, 1.0, 1.0), (4, 1e30, 1.0, 1.0), (5, 0.25, 0.25, 0.25)]
    risk = spark.createDataFrame(rows, "ID_CLIENTE BIGINT, RIESGO_CENTRAL_1 DOUBLE, RIESGO_CENTRAL_2 DOUBLE, RIESGO_CENTRAL_3 DOUBLE")
    own = score.scalar_udf(risk, "RIESGO_PONDERADO", jobs.weighted_risk_formula(), risk.columns[1:])
    native = {r.ID_CLIENTE: repr(r.RIESGO_PONDERADO) for r in bk.weighted_risk(risk).collect()}
    assert {r.ID_CLIENTE: repr(r.RIESGO_PONDERADO) for r in own.collect()} == native


def test_a_failed_audit_does_not_stop_the_reports(spark, data_root, monkeypatch, tmp_path):
    def broken(*_):
        raise RuntimeError("no profile")

    monkeypatch.setattr(bk, "quality_audit", broken)
    feed = read_table(spark, f"{data_root}/sf0.001", "bank_feed")
    result = pipelines.run_basic(spark, feed, jobs.risk_table(spark, f"{data_root}/sf0.001"), str(tmp_path / "out"))
    assert list(result.failures) == ["perfiles"] and "no profile" in result.failures["perfiles"]
    assert pipelines.read_reports(spark, str(tmp_path / "out")).count() == result.reports.count() > 0


def test_history_over_months_and_equal_moments(spark):
    at = lambda m, d, name, age: ((f"2024-{m:02}-{d:02} 00:00:00"), (7, name, age, 1.0))
    # Made up for the test: the attributes change within a month, over a month's end, and back.
    rows = [at(1, 1, "A", 30), at(1, 1, "B", 30), at(1, 5, "A", None), at(2, 1, "A", None), at(4, 1, "A", 30), at(4, 2, "A", 30)]
    kind = "t STRING, PERSONA STRUCT<ID_PERSONA: BIGINT, NOMBRE_PERSONA: STRING, EDAD: BIGINT, SALARIO: DOUBLE>"
    feed = spark.createDataFrame(rows, kind).select(F.col("t").cast("timestamp").alias("RECIBIDO"), "PERSONA")
    got = bk.persons_history(feed).select("EDAD", F.date_format("desde", "MMdd"), F.date_format("hasta", "MMdd")).orderBy("desde").collect()
    assert [tuple(r) for r in got] == [(30, "0101", "0105"), (None, "0105", "0401"), (30, "0401", None)]


def test_resize_by_rows_targets(spark):
    for rows, expected in [(0, 1), (10_000, 1), (10_001, 2)]:
        df = spark.range(rows)
        assert layout.resize_by_rows(df, 10_000).rdd.getNumPartitions() == expected
    with pytest.raises(ValueError):
        layout.resize_by_rows(spark.range(3), 0)


def test_resize_by_rows_does_not_sort(spark):
    # One cardholder has most rows, some rows lack values, and every row comes twice.
    rows = spark.range(0, 20_000, 1, 4).selectExpr("if(id % 5 > 0, 7, id) AS person", "nullif(id % 1000, 3) AS amount", "nullif(string(id), '8') AS day")
    rows = rows.union(rows)
    sized = layout.resize_by_rows(rows, 4_000, rows=40_000)
    assert "RoundRobin" not in sized._jdf.queryExecution().executedPlan().toString()
    sizes = [r["count"] for r in sized.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 4_400
    assert sized.columns == rows.columns and sized.exceptAll(rows).isEmpty() and sized.count() == 40_000
    assert layout.resize_by_rows(spark.range(9).selectExpr("map(id, 1) AS m"), 3, rows=9).count() == 9


def test_stage_twice_under_one_name(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    first = layout.stage_parquet(df, "repetida")
    second = layout.stage_parquet(first, "repetida")
    assert sorted(first.collect()) == sorted(second.collect()) == sorted(df.collect())


def test_keep_and_release(spark):
    df = spark.range(10)
    with layout.kept(df, "disk") as table:
        assert table.storageLevel == StorageLevel.DISK_ONLY
        assert table.count() == 10
    assert df.storageLevel == StorageLevel.NONE
    layout.release(spark.range(3))


def test_checkpoint_cuts_lineage(spark):
    df = spark.range(50).groupBy((F.col("id") % 5).alias("k")).count()
    saved = layout.checkpoint_table(df)
    assert "Aggregate" not in saved._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(saved.collect()) == sorted(df.collect())


def test_report_csv_bytes(spark, tmp_path):
    from feedsmith.sources import files

    # Made-up names with a Latin-1 accent and a character outside Latin-1.
    df = spark.createDataFrame([("María", "a€b", " x|y ")], "a STRING, b STRING, c STRING")
    out = str(tmp_path / "rep")
    files.sink_csv_report(df.coalesce(1), out)
    data = b"".join(p.read_bytes() for p in (tmp_path / "rep").glob("*.csv"))
    assert b"Mar\xeda" in data and b"a?b" in data and b'"x|y"' in data
    with pytest.raises(Exception):
        files.sink_csv_report(df, out)


def test_segment_lookup_assigns_one_segment(spark):
    wide = spark.createDataFrame(
        [(1, "A", 35, 2000.0, 0.1, 9, "M", "d", 1.0), (2, "B", 60, 5000.0, 0.1, 9, "M", "d", 1.0), (3, "C", 35, 900.0, None, 9, "M", "d", 1.0)],
        bk.REPORT_SCHEMA,
    )
    got = {r.ID_PERSONA: r.SEGMENTO for r in bk.assign_segment(wide).collect()}
    assert got == {1: 1, 2: 3, 3: None}


def test_distinct_estimates_count_empty_text_and_all_null(spark):
    from feedsmith.operators.approx import approx_distinct

    # Made-up values: empty text, -0.0 next to 0.0, and a column with no value.
    df = spark.createDataFrame([("", 0.0, None), ("a", -0.0, None), ("a", 1.5, None)], "t STRING, d DOUBLE, n BIGINT")
    got = {r.columna: r.distintos for r in approx_distinct(df, ["t", "d", "n"]).collect()}
    assert got == {"t": 2.0, "d": 2.0, "n": 0.0}
