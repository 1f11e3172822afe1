"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import math

import duckdb

TABLES = ["bank_feed", "credit_risk", "feed_json_lines", "risk_csv_lines", "ventas_producto", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    got, exp = normalise(spark_rows), normalise(duck_rows)
    if got == exp:
        return True, ""
    g, e = set(got), set(exp)
    return False, f"spark {len(got)} rows, duckdb {len(exp)}; only spark {sorted(g - e, key=repr)[:3]}; only duckdb {sorted(e - g, key=repr)[:3]}"
