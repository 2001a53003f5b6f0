"""Physical-plan checks: pushdown, pruning, join strategies, Python stages."""

import re

from leadflow.plans import failure_queue, intake_jobs, reports, retry_jobs, token_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_eligibility_filter_reaches_the_scan(spark, tables):
    text = plan(retry_jobs.eligible_retries(spark, tables))
    assert "PushedFilters: [IsNotNull(retry_count), IsNotNull(last_retry_status), LessThan(retry_count,4)" in text
    assert "ReadSchema: struct<request_id:string,retry_count:int,last_retry_status:string,create_ts:timestamp_ntz>" in text


def test_token_check_is_an_equi_join(spark, tables):
    text = plan(intake_jobs.authorize_submissions(spark, tables))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    # Both the client's IP (or the row's own key, if it needs no check) and its token.
    assert re.search(r"(HashJoin|SortMergeJoin) \[_key#\d+, coalesce\(auth_token", text)


def test_only_conversion_to_xml_runs_python(spark, tables):
    for job in (
        intake_jobs.route_submissions, intake_jobs.decode_client_ids, token_jobs.validated_requests,
        retry_jobs.eligible_retries, retry_jobs.classify_retry_results, reports.leads_by_source_daily,
    ):
        assert "Python" not in plan(job(spark, tables)) and "MapInPandas" not in plan(job(spark, tables))
    assert plan(intake_jobs.render_lead_xml(spark, tables)).count("ArrowEvalPython") == 1


def test_the_queue_is_scanned_once_for_leads_and_orphans(spark, tables):
    for job in (retry_jobs.attach_payloads, retry_jobs.orphaned_requests, retry_jobs.retry_backlog_age):
        text = plan(job(spark, tables))
        assert len([line for line in text.splitlines() if "Scan parquet" in line and "lead_queue.parquet" in line]) == 1


def test_routing_does_not_read_bodies(spark, tables):
    text = plan(intake_jobs.route_submissions(spark, tables))
    scans = [line for line in text.splitlines() if "submissions.parquet" in line]
    assert scans and all("body" not in line.split("ReadSchema")[1] for line in scans)


def test_latest_payload_aggregates_before_the_shuffle(spark, tables):
    text = plan(failure_queue.latest_payloads(spark, tables))
    assert "partial_max_by" in text


def test_top_k_does_not_sort_everything(spark, tables):
    text = plan(retry_jobs.recent_requests(spark, tables))
    assert "TakeOrderedAndProject" in text
