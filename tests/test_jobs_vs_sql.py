"""Every batch job against its DuckDB statement, on the small and the odd tables."""

import os

import pytest

from feedsmith.plans import expected_sql as sql
from feedsmith.plans import jobs
from tests.compare import duck, same_rows

CASES = {
    "banking_reports_basic": (jobs.banking_reports_basic, sql.BANKING_REPORTS_SQL),
    "banking_reports_staged": (jobs.banking_reports_staged, sql.BANKING_REPORTS_SQL),
    "banking_reports_from_files": (jobs.banking_reports_from_files, sql.BANKING_REPORTS_FROM_FILES_SQL),
    "banking_quality_audit": (jobs.banking_quality_audit, sql.BANKING_QUALITY_AUDIT_SQL),
    "feed_json_ingest": (jobs.feed_json_ingest, sql.FEED_JSON_INGEST_SQL),
    "feed_json_quarantine": (jobs.feed_json_quarantine, sql.FEED_JSON_QUARANTINE_SQL),
    "risk_csv_ingest": (jobs.risk_csv_ingest, sql.RISK_CSV_INGEST_SQL),
    "risk_csv_bad_lines": (jobs.risk_csv_bad_lines, sql.RISK_CSV_BAD_LINES_SQL),
    "scan_risk_csv_header": (jobs.scan_risk_csv_header, sql.SCAN_RISK_CSV_HEADER_SQL),
    "product_sales_view": (jobs.product_sales_view, sql.PRODUCT_SALES_VIEW_SQL),
    "sales_above_threshold": (jobs.sales_above_threshold, sql.SALES_ABOVE_THRESHOLD_SQL),
    "flatten_feed": (jobs.flatten_feed, sql.FLATTEN_FEED_SQL),
    "model_transactions": (jobs.model_transactions, sql.MODEL_TRANSACTIONS_SQL),
    "model_persons": (jobs.model_persons, sql.MODEL_PERSONS_SQL),
    "model_companies": (jobs.model_companies, sql.MODEL_COMPANIES_SQL),
    "profile_transactions": (jobs.profile_transactions, sql.PROFILE_TRANSACTIONS_SQL),
    "profile_persons": (jobs.profile_persons, sql.PROFILE_PERSONS_SQL),
    "profile_companies": (jobs.profile_companies, sql.PROFILE_COMPANIES_SQL),
    "profile_risk": (jobs.profile_risk, sql.PROFILE_RISK_SQL),
    "duplicate_transactions": (jobs.duplicate_transactions, sql.DUPLICATE_TRANSACTIONS_SQL),
    "duplicate_companies": (jobs.duplicate_companies, sql.DUPLICATE_COMPANIES_SQL),
    "duplicate_person_total": (jobs.duplicate_person_total, sql.DUPLICATE_PERSON_TOTAL_SQL),
    "clean_transactions": (jobs.clean_transactions, sql.CLEAN_TRANSACTIONS_SQL),
    "clean_companies": (jobs.clean_companies, sql.CLEAN_COMPANIES_SQL),
    "dedup_persons": (jobs.dedup_persons, sql.DEDUP_PERSONS_SQL),
    "clean_persons": (jobs.clean_persons, sql.CLEAN_PERSONS_SQL),
    "weighted_risk": (jobs.weighted_risk, sql.WEIGHTED_RISK_SQL),
    "risk_score_user_function": (jobs.risk_score_user_function, sql.WEIGHTED_RISK_SQL),
    "join_person": (jobs.join_person, sql.JOIN_PERSON_SQL),
    "join_company": (jobs.join_company, sql.JOIN_COMPANY_SQL),
    "join_risk": (jobs.join_risk, sql.JOIN_RISK_SQL),
    "filter_merchant_amount": (jobs.filter_merchant_amount, sql.FILTER_MERCHANT_AMOUNT_SQL),
    "report_segment_1": (jobs.report_segment_1, sql.REPORT_SEGMENT_SQL[1]),
    "report_segment_2": (jobs.report_segment_2, sql.REPORT_SEGMENT_SQL[2]),
    "report_segment_3": (jobs.report_segment_3, sql.REPORT_SEGMENT_SQL[3]),
    "write_segment_reports": (jobs.write_segment_reports, sql.WRITE_SEGMENT_REPORTS_SQL),
    "segment_assignment": (jobs.segment_assignment, sql.SEGMENT_ASSIGNMENT_SQL),
    "segment_summary": (jobs.segment_summary, sql.SEGMENT_SUMMARY_SQL),
    "segment_counts_all_merchants": (jobs.segment_counts_all_merchants, sql.SEGMENT_COUNTS_ALL_MERCHANTS_SQL),
    "step_row_counts": (jobs.step_row_counts, sql.STEP_ROW_COUNTS_SQL),
    "risk_coverage_audit": (jobs.risk_coverage_audit, sql.RISK_COVERAGE_AUDIT_SQL),
    "conform_persons_schema": (jobs.conform_persons_schema, sql.CONFORM_PERSONS_SCHEMA_SQL),
    "persons_age_plus_five": (jobs.persons_age_plus_five, sql.PERSONS_AGE_PLUS_FIVE_SQL),
    "merchant_amount_summary": (jobs.merchant_amount_summary, sql.MERCHANT_AMOUNT_SUMMARY_SQL),
    "feed_column_profile": (jobs.feed_column_profile, sql.FEED_COLUMN_PROFILE_SQL),
    "preview_feed": (jobs.preview_feed, sql.PREVIEW_FEED_SQL),
    "person_attribute_conflicts": (jobs.person_attribute_conflicts, sql.PERSON_ATTRIBUTE_CONFLICTS_SQL),
    "reject_transactions": (jobs.reject_transactions, sql.REJECT_TRANSACTIONS_SQL),
    "reject_persons": (jobs.reject_persons, sql.REJECT_PERSONS_SQL),
    "merchant_daily_amounts": (jobs.merchant_daily_amounts, sql.MERCHANT_DAILY_AMOUNTS_SQL),
    "person_spend_with_risk": (jobs.person_spend_with_risk, sql.PERSON_SPEND_WITH_RISK_SQL),
    "resize_by_rows": (jobs.resize_by_rows, sql.CLEAN_TRANSACTIONS_SQL),
    "rebalance_table": (jobs.rebalance_table, sql.FLATTEN_FEED_SQL),
    "compact_table": (jobs.compact_table, sql.FILTER_MERCHANT_AMOUNT_SQL),
    "null_flag": (jobs.null_flag, sql.NULL_FLAG_SQL),
    "persons_history": (jobs.persons_history, sql.PERSONS_HISTORY_SQL),
    "merchant_affinity": (jobs.merchant_affinity, sql.MERCHANT_AFFINITY_SQL),
    "incremental_risk_upsert": (jobs.incremental_risk_upsert, sql.INCREMENTAL_RISK_UPSERT_SQL),
    "cardholder_retention": (jobs.cardholder_retention, sql.CARDHOLDER_RETENTION_SQL),
    "stage_parquet": (jobs.stage_parquet, sql.CLEAN_TRANSACTIONS_SQL),
    "checkpoint_table": (jobs.checkpoint_table, sql.JOIN_COMPANY_SQL),
    "reuse_table_level": (jobs.reuse_table_level, sql.FILTER_MERCHANT_AMOUNT_SQL),
    "fecha_formats": (jobs.fecha_formats, sql.FECHA_FORMATS_SQL),
    "merchant_name_variants": (jobs.merchant_name_variants, sql.MERCHANT_NAME_VARIANTS_SQL),
    "late_arrivals": (jobs.late_arrivals, sql.LATE_ARRIVALS_SQL),
    "delivery_repeats": (jobs.delivery_repeats, sql.DELIVERY_REPEATS_SQL),
    "risk_at_purchase": (jobs.risk_at_purchase, sql.RISK_AT_PURCHASE_SQL),
    "monthly_merchant_ranking": (jobs.monthly_merchant_ranking, sql.MONTHLY_MERCHANT_RANKING_SQL),
    "feed_drift": (jobs.feed_drift, sql.FEED_DRIFT_SQL),
    "report_changes": (jobs.report_changes, sql.REPORT_CHANGES_SQL),
    "linked_cardholders": (jobs.linked_cardholders, sql.LINKED_CARDHOLDERS_SQL),
    "event_visits": (jobs.event_visits, sql.EVENT_VISITS_SQL),
    "feed_by_merchant_and_date": (jobs.feed_by_merchant_and_date, sql.FEED_BY_MERCHANT_AND_DATE_SQL),
    "expire_personal_data": (jobs.expire_personal_data, sql.EXPIRE_PERSONAL_DATA_SQL),
}

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    job, statement = CASES[name]
    ok, why = same_rows(job(spark, data_dir).collect(), duck(data_dir).execute(statement).fetchall())
    assert ok, f"{name} on {dataset}: {why}"


def test_job_columns_and_types(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    assert jobs.banking_reports_basic(spark, data_dir).dtypes == [
        ("REPORTE", "int"), ("ID_PERSONA", "bigint"), ("NOMBRE_PERSONA", "string"), ("EDAD", "bigint"),
        ("SALARIO", "double"), ("RIESGO_PONDERADO", "double"), ("ID_EMPRESA", "bigint"),
        ("NOMBRE_EMPRESA", "string"), ("FECHA", "string"), ("MONTO", "double"),
    ]
    assert jobs.conform_persons_schema(spark, data_dir).dtypes == [
        ("ID_PERSONA", "bigint"), ("NOMBRE_PERSONA", "string"), ("EDAD", "int"), ("SALARIO", "double"),
    ]
    assert jobs.risk_csv_ingest(spark, data_dir).dtypes[2] == ("ID_CLIENTE", "int")


@pytest.mark.parametrize("dataset", DATASETS)
def test_unusual_purchases_match_sql(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    key = lambda r: repr(tuple(r)[:4])
    got = sorted(jobs.unusual_purchases(spark, data_dir).collect(), key=key)
    expected = sorted(duck(data_dir).execute(sql.UNUSUAL_PURCHASES_SQL).fetchall(), key=key)
    assert [tuple(r)[:4] for r in got] == [r[:4] for r in expected]
    for r, e in zip(got, expected, strict=True):
        assert tuple(r)[4:] == pytest.approx(e[4:])
