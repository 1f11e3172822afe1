"""File readers and writers on small hand-written files (made-up contents)."""

from feedsmith.plans import banking as bk
from feedsmith.sources import files


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode("utf-8"))


BUREAU = "ID_CLIENTE;RIESGO_CENTRAL_1;RIESGO_CENTRAL_2;RIESGO_CENTRAL_3\r\n" "1;0.1;0.6;0.4\r\n" "z;0,4; 0.5 ;\r\n" "\r\n" '"3";"0.25";1e-1;0.3;extra\r\n' "4;0.5\r\n"


def test_csv_with_declared_types(spark, tmp_path):
    _write(tmp_path / "csv", "buro.csv", BUREAU)
    rows = files.scan_csv_schema(spark, str(tmp_path / "csv"), bk.RISK_SCHEMA, sep=";").collect()
    assert sorted((tuple(r) for r in rows), key=repr) == sorted(
        [(1, 0.1, 0.6, 0.4), (None, None, 0.5, None), (3, 0.25, 0.1, 0.3), (4, 0.5, None, None)], key=repr
    )


def test_csv_header_and_inferred_types(spark, tmp_path):
    _write(tmp_path / "csv", "buro.csv", BUREAU)
    text = files.scan_csv_header(spark, str(tmp_path / "csv"), sep=";")
    assert text.columns == bk.RISK_COLUMNS and set(dict(text.dtypes).values()) == {"string"}
    inferred = dict(files.scan_csv_infer(spark, str(tmp_path / "csv"), sep=";").dtypes)
    assert inferred["ID_CLIENTE"] == "string" and inferred["RIESGO_CENTRAL_3"] == "double"


def test_json_lines_with_declared_and_inferred_schema(spark, tmp_path):
    lines = [
        '{"EMPRESA":{"ID_EMPRESA":5,"NOMBRE_EMPRESA":"Caf\\u00e9"},"TRANSACCION":{"FECHA":"2024-01-01","MONTO":1.5}}',
        '{"EMPRESA":{"ID_EMPRESA":6},"PERSONA":{"ID_PERSONA":9,"EDAD":40}}',
    ]
    _write(tmp_path / "json", "feed.jsonl", "\n".join(lines) + "\n")
    schema = bk.FEED_SCHEMA
    typed = files.scan_json_schema(spark, str(tmp_path / "json"), schema)
    flat = bk.flatten_feed(typed).collect()
    assert sorted(r.ID_EMPRESA for r in flat) == [5, 6]
    assert {r.NOMBRE_EMPRESA for r in flat} == {"Café", None}
    inferred = files.schema_rows(spark, files.scan_json_infer(spark, str(tmp_path / "json"), **files.STRICT_JSON).schema)
    kinds = {r.campo: r.tipo for r in inferred.collect()}
    assert kinds["EMPRESA"] == "struct" and kinds["TRANSACCION.MONTO"] == "double" and kinds["PERSONA.EDAD"] == "bigint"


def test_report_round_trip_keeps_numbers_and_types(spark, tmp_path):
    rows = [(1, "Ana  ", 30, 1000.0, None, 7, "Amazon", "2024-01-01", 1.0e7)]
    df = spark.createDataFrame(rows, bk.REPORT_SCHEMA)
    out = str(tmp_path / "rep")
    files.sink_csv_report(df, out)
    back = files.read_csv_report(spark, out, bk.REPORT_SCHEMA).collect()
    assert [tuple(r) for r in back] == [(1, "Ana", 30, 1000.0, None, 7, "Amazon", "2024-01-01", 1.0e7)]
