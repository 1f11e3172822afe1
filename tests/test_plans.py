"""Physical plans: pushdown, single scans, no Python or cartesian steps."""

import os

from feedsmith.plans import banking as bk
from feedsmith.plans import jobs
from feedsmith.plans import pipelines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_and_pushes_filters(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    flat = jobs.flat_feed(spark, data_dir)
    plan = _plan(pipelines.filtered_wide(flat, jobs.risk_table(spark, data_dir)))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "PushedFilters" in plan


def test_feed_profiles_share_one_scan(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    flat = jobs.flat_feed(spark, data_dir)
    plan = _plan(bk.quality_audit(flat, jobs.risk_table(spark, data_dir)))
    # One scan for the global feed aggregate, one for the duplicate total, one for the bureau table.
    assert plan.count("FileScan parquet") <= 3


def test_scan_reads_only_needed_leaves(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.clean_companies(spark, data_dir))
    assert "PERSONA" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_reports_need_no_other_merchants(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    flat, risk = jobs.flat_feed(spark, data_dir), jobs.risk_table(spark, data_dir)
    early = pipelines.filtered_wide(flat, risk)
    late = jobs.filter_merchant_amount(spark, data_dir)
    assert sorted(early.collect(), key=repr) == sorted(late.collect(), key=repr)
    assert "In(EMPRESA.ID_EMPRESA" in _plan(early) or "EqualTo(EMPRESA.ID_EMPRESA" in _plan(early)


def test_survivor_dedup_reduces_before_the_shuffle(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    df = jobs.dedup_persons(spark, data_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The survivor min runs partially in each map task before the exchange on the id.
    assert "partial_min" in plan
    assert "Exchange" in plan and "Window" not in plan


def test_resumed_job_lays_out_only_what_is_left_to_read(spark, data_root, tmp_path, monkeypatch):
    data_dir, out = os.path.join(data_root, "odd"), str(tmp_path)
    kept, keep = [], pipelines.layout.keep
    monkeypatch.setattr(pipelines.layout, "keep", lambda df, level: kept.append(df) or keep(df, level))
    run = lambda steps: pipelines.run_staged(spark, jobs.feed(spark, data_dir), jobs.risk_table(spark, data_dir), out, f"{out}/stages", steps=steps)
    run(2)
    resumed = run(None)
    assert [set(df.columns) for df in kept] == [{*bk.TX_COLUMNS, *bk.COMPANY_COLUMNS}, {*bk.PERSON_COLUMNS}]
    whole = jobs.banking_reports_basic(spark, data_dir)
    assert sorted(resumed.reports.collect(), key=repr) == sorted(whole.collect(), key=repr)
