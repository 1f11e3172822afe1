"""Risk estimates, bureau deliveries, linked and grouped cardholders, visits and
drift on small rows made up for the tests."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedsmith.operators.drift import monthly_drift
from feedsmith.operators.visits import join_visits
from feedsmith.plans import cardholders, jobs, pipelines, risk
from feedsmith.session import new_folder

TX = "ID_PERSONA BIGINT, ID_EMPRESA BIGINT, FECHA STRING, MONTO DOUBLE"


def solved(links: set, known: dict) -> dict:
    """Estimates from one system of linear equations over all merchants and cardholders."""
    reached, grown = {m for p, m in links if p in known}, True
    while grown:
        people = {p for p, m in links if m in reached}
        grown = (wider := {m for p, m in links if p in people}) != reached
        reached = wider
    nodes = sorted({("m", m) for m in reached} | {("p", p) for p, m in links if m in reached and p not in known})
    at = {n: i for i, n in enumerate(nodes)}
    a, b = np.eye(len(nodes)), np.zeros(len(nodes))
    for kind, name in nodes:
        mine = [(p, m) for p, m in links if name == (m if kind == "m" else p)]
        for p, m in mine:
            other = ("p", p) if kind == "m" else ("m", m)
            if kind == "m" and p in known:
                b[at[kind, name]] += known[p] / len(mine)
            else:
                a[at[kind, name], at[other]] -= 1 / len(mine)
    x = np.linalg.solve(a, b) if nodes else []
    return {p: (sum(q == p for q, _ in links), x[at["p", p]] if ("p", p) in at else None) for p in {p for p, _ in links} - set(known)}


@pytest.mark.parametrize("share_known", [0.9, 0.3, 0.0])
def test_estimated_risk_solves_all_equations(spark, share_known):
    pick = random.Random(3)
    links = {(p, pick.randrange(12)) for p in range(80) for _ in range(pick.randrange(1, 4))} | {(900, 90), (901, 90)}
    known = {p: pick.random() + 0.1 for p in range(80) if pick.random() < share_known}
    tx = spark.createDataFrame([(p, m, "2025-01-01", float(k)) for p, m in links for k in range(2)], TX)
    scored = spark.createDataFrame([*known.items(), (900, None), (901, math.nan), (None, 0.5)], "ID_CLIENTE BIGINT, RIESGO_PONDERADO DOUBLE")
    found = {r.ID_PERSONA: (r.comercios, r.riesgo_estimado) for r in risk.estimate_risk(tx, scored).collect()}
    expected = solved(links, known)
    assert found.keys() == expected.keys() and found[900] == (1, None)
    for p, (merchants, value) in expected.items():
        assert found[p] == (merchants, None if value is None else pytest.approx(value, rel=1e-4))


def test_later_deliveries_do_not_change_earlier_purchases(spark):
    tx = spark.createDataFrame([(1, 5, d, 9.0) for d in ("2024-12-31", "01/02/2025", "20250331", "no date")] + [(2, 5, "2025-06-01", 9.0)], TX)
    held = spark.createDataFrame([(1, 0.1, 0.1, 0.1), (1, 0.2, 0.2, 0.2)], "ID_CLIENTE BIGINT, RIESGO_CENTRAL_1 DOUBLE, RIESGO_CENTRAL_2 DOUBLE, RIESGO_CENTRAL_3 DOUBLE")
    header = "ID_CLIENTE;RIESGO_CENTRAL_1;RIESGO_CENTRAL_2;RIESGO_CENTRAL_3"
    sent = {"r_20250201.csv": "1;0.5;0.5;0.5", "r_202503_b.csv": "1;0.7;0.7;0.7", "r_202503_a.csv": "1;0.6;0.6;0.6", "r_209913.csv": "1;0.9;0.9;0.9", "none.csv": "2;1;1;1"}
    lines = spark.createDataFrame([(f, k, x) for f, one in sent.items() for k, x in ((1, header), (2, one))], "file_name STRING, line_no BIGINT, line STRING")
    found = sorted((r.ID_PERSONA, str(r.dia), r.RIESGO_PONDERADO) for r in risk.risk_at_purchase(tx, held, lines).collect())
    assert found == [(1, "2024-12-31", 0.1), (1, "2024-12-31", 0.2), (1, "2025-02-01", 0.5), (1, "2025-03-31", 0.7), (2, "2025-06-01", None)]


def near(a: str, b: str) -> bool:
    """Whether one character added, removed or replaced turns one word into the other."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_names_agree_up_to_one_letter(spark):
    people = [
        (1, "José  Núñez", 30, 1000.0), (2, "nunez JOSE", 31, 800.0), (3, "Jose Nuñe", 30, 1000.0), (4, "Jose Nunes", 29, 1000.0),
        (5, "Jos Nunes", 30, 1000.0), (6, "Jose Nunez", 32, 1000.0), (7, "Jose Nunez", 30, 799.0), (8, None, 30, 1000.0), (9, " ", 30, 1000.0),
        (10, "Ana Ana Paz", 40, 500.0), (11, "Ana Paz Paz", 40, 500.0), (12, "Ana Paz", 40, 500.0), (13, "Jose Nunez", None, 1000.0), (14, "Jose Nunez", 30, math.nan),
    ]
    rows = spark.createDataFrame(people, "ID_PERSONA BIGINT, NOMBRE_PERSONA STRING, EDAD BIGINT, SALARIO DOUBLE")
    found = {(r.ID_PERSONA_1, r.ID_PERSONA_2): r.letras for r in cardholders.linked_cardholders(rows).collect()}
    words = lambda n: sorted(n.lower().translate(str.maketrans("ñéú", "neu")).split())
    expected = {}
    for (i, n, a, s), (j, m, b, t) in itertools.combinations([p for p in people if p[1] and p[1].strip() and p[2] and p[3] == p[3]], 2):
        v, w = words(n), words(m)
        if abs(a - b) <= 1 and 5 * min(s, t) >= 4 * max(s, t) and len(v) == len(w):
            if v == w:
                expected[i, j] = 0
            elif any(v[:x] + v[x + 1 :] == w[:y] + w[y + 1 :] and near(v[x], w[y]) for x in range(len(v)) for y in range(len(w))):
                expected[i, j] = 1
    assert found == expected and expected[1, 2] == 0 and expected[1, 3] == 1 and (10, 11) not in expected


def test_groups_are_tight(spark):
    """Five clear clusters must come out whole."""
    centres = [(1, 5.0, 20, 500.0), (3, 900.0, 25, 40_000.0), (12, 40.0, 55, 900.0), (2, 5000.0, 50, 9000.0), (20, 3000.0, 30, 700.0)]
    rows = [(10 * g + k, a + k % 2, s, m + k) for g, (n, m, a, s) in enumerate(centres) for k in range(9) for _ in range(n)]
    joined = spark.createDataFrame(rows, "ID_PERSONA BIGINT, EDAD BIGINT, SALARIO DOUBLE, MONTO DOUBLE")
    found = cardholders.group_cardholders(joined).collect()
    groups = {g: {r.grupo for r in found if r.ID_PERSONA // 10 == g} for g in range(5)}
    assert len(found) == 45 and all(len(g) == 1 for g in groups.values()) and set().union(*groups.values()) == {1, 2, 3, 4, 5}
    assert cardholders.group_cardholders(joined.limit(0)).count() == 0
    assert cardholders.group_cardholders(joined.filter("ID_PERSONA = 0")).count() == 1


def test_visits(spark):
    noon = dt.datetime(2025, 1, 1, 23, 40)
    minutes = {1: [0, 29, 58, 88, 88], 2: [0], 3: [0, 29.999, 59.999], None: [0]}
    rows = [(u, noon + dt.timedelta(minutes=m)) for u, ms in minutes.items() for m in ms] + [(4, None)]
    found = sorted(tuple(r) for r in join_visits(spark.createDataFrame(rows, "u BIGINT, ts TIMESTAMP_NTZ"), "u", "ts").collect())
    at = lambda m: noon + dt.timedelta(minutes=m)
    assert found == [(1, at(0), at(58), 3), (1, at(88), at(88), 2), (2, at(0), at(0), 1), (3, at(0), at(29.999), 2), (3, at(59.999), at(59.999), 1)]


def test_drift(spark):
    months = {1: [1.0, 2.0, None], 2: [1.0, 1.0, 2.0, 2.0], 3: [5e5, -7e4, math.inf], 4: [None, math.nan], 6: [1.0], 7: [-math.inf, 1.0]}
    rows = spark.createDataFrame([(dt.date(2025, m, 1), x) for m, xs in months.items() for x in xs], "m DATE, x DOUBLE")
    found = {r.mes.month: (r.valores, r.nulos, r.distancia) for r in monthly_drift(rows, F.col("m"), ["x"]).collect()}
    assert found == {2: (4, 0.0, 0.0), 3: (3, 0.0, pytest.approx(2 / 3)), 4: (0, 1.0, None), 7: (2, 0.0, 0.5)}


def test_blank_lines_give_no_rows(spark):
    lines = spark.createDataFrame([("a.json", 1, ""), ("a.json", 2, "  ")], "file_name STRING, line_no BIGINT, line STRING")
    parsed, quarantine = pipelines.ingest_feed_lines(lines, new_folder(spark, "en_blanco"))
    assert parsed.count() == quarantine.count() == 0 and len(parsed.columns) == 10
    parsed, quarantine = pipelines.ingest_feed_lines(lines.limit(0), new_folder(spark, "vacio"))
    assert parsed.count() == quarantine.count() == 0


def test_profile_of_cardholders_reads_the_feed_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = jobs.profile_persons(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_reports_drop_other_merchants_in_the_scan(spark, data_root):
    plan = jobs.report_segment_1(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "MONTO" in line]
    assert scans and all("GreaterThan(TRANSACCION.MONTO" in s and "EMPRESA.ID_EMPRESA" in s for s in scans)
