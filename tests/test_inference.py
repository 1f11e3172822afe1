"""Schema and type inference against plain-Python brute force over the lines."""

import json
import os
import re

from feedsmith.plans import jobs


def _reject_constant(name):
    raise ValueError(name)


def _kind(value):
    if isinstance(value, dict):
        return "struct"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    if value is None:
        return "null"
    if isinstance(value, list):
        return "array"
    return "string"


def _walk(obj, prefix, out):
    for key, value in obj.items():
        path = f"{prefix}.{key}" if prefix else key
        out.setdefault(path, set()).add(_kind(value))
        if isinstance(value, dict):
            _walk(value, path, out)


def _brute_force_schema(lines):
    kinds, corrupt = {}, False
    for line in lines:
        if not line.strip():
            continue
        try:
            obj = json.loads(line, parse_constant=_reject_constant)
            ok = isinstance(obj, dict) and re.search(r"^\s*\{", line) and re.search(r"\}\s*$", line)
        except ValueError:
            ok = False
        if not ok:
            corrupt = True
            continue
        _walk(obj, "", kinds)
    typed = {}
    for path, seen in kinds.items():
        seen = seen - {"null"}
        if not seen:
            typed[path] = "string"
        elif len(seen) == 1:
            typed[path] = next(iter(seen))
        elif seen == {"bigint", "double"}:
            typed[path] = "double"
        else:
            typed[path] = "string"
    if corrupt:
        typed["_corrupt_record"] = "string"
    return typed


def test_feed_schema_matches_brute_force(spark, data_root):
    for dataset in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, dataset)
        lines = [r.line for r in jobs.feed_lines(spark, data_dir).select("line").collect()]
        got = {r.campo: r.tipo for r in jobs.infer_feed_schema(spark, data_dir).collect()}
        assert got == _brute_force_schema(lines), dataset


def _narrowest(cells):
    values = [c.strip(" ") for c in cells if c is not None]
    if not values:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31 for v in values):
        return "int"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in values):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in values):
        return "double"
    return "string"


def test_csv_types_match_brute_force(spark, data_root):
    for dataset in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, dataset)
        cells = jobs.scan_risk_csv_header(spark, data_dir).collect()
        names = ["ID_CLIENTE", "RIESGO_CENTRAL_1", "RIESGO_CENTRAL_2", "RIESGO_CENTRAL_3"]
        expected = {n: _narrowest([r[n] for r in cells]) for n in names}
        got = {r.columna: r.tipo for r in jobs.scan_risk_csv_infer(spark, data_dir).collect()}
        assert got == expected, dataset
