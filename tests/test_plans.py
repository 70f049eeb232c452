"""Test the physical plan properties that performance at scale depends on."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chargetally import workspace
from chargetally.operators.lookups import build_key_filter
from chargetally.operators.rows import union_all
from chargetally.plans import duplicates, estimates, line_counts, reports
from chargetally.plans.feeds import ALL_FEEDS, CHARGE_MASTER, uploads
from chargetally.plans.reconciliation import reconcile_volumes
from chargetally.schemas import BATCH_KEYS
from chargetally.sources.inputs import Inputs
from tests.builders import to_multiset


@pytest.fixture(scope="module")
def inputs(spark, sample_tables):
    return Inputs.in_folder(spark, sample_tables)


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.mark.parametrize("feed", ALL_FEEDS, ids=lambda feed: feed.name)
def test_feed_shuffles_only_partial_aggregates_and_prunes_patient_columns(
    feed, inputs, explain
):
    plan = explain(feed.upload(inputs))

    assert count_operators(plan, "BroadcastHashJoin") == len(feed.lookup_names)
    assert count_operators(plan, "Exchange") == len(feed.branches(inputs)) + (
        "cdm_wide" in feed.lookup_names
    )
    assert "partial_sum" in plan and "Python" not in plan
    assert f"EqualTo(feed,{feed.name})" in plan
    assert "mrn" not in plan and "pat_name" not in plan and "payer" not in plan


def test_batch_filter_is_pushed_down_to_extract_scans(spark, inputs, explain):
    batch_filter = build_key_filter(
        spark.sql("SELECT 'direct' AS feed, 'JAN2022' AS batch_id"), BATCH_KEYS
    )

    include_plan, exclude_plan = (
        explain(uploads(inputs).filter(predicate))
        for predicate in (batch_filter, ~batch_filter)
    )

    assert (
        count_operators(include_plan, "Scan") == 1
        and "EqualTo(batch_id,JAN2022)" in include_plan
    )
    assert exclude_plan.count("Not(EqualTo(batch_id,JAN2022))") == 1


def test_all_feeds_and_reconciliation_share_one_extract_scan(
    inputs, explain, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        line_counts,
        "materialize",
        lambda df: materialized_dfs.append(df) or workspace.materialize(df),
    )

    reconciled_df = reconcile_volumes(inputs)

    assert [count_operators(explain(df), "Scan") for df in materialized_dfs] == [1]
    assert "charge_1" not in explain(reconciled_df)
    shared_scan_df = line_counts.build_uploads_from_counts(
        line_counts.count_lines(inputs, ALL_FEEDS), inputs, ALL_FEEDS
    )
    assert to_multiset(shared_scan_df) == to_multiset(uploads(inputs))


def test_upload_is_unchanged_when_broadcast_joins_are_disabled(
    inputs, explain, configure
):
    expected = to_multiset(CHARGE_MASTER.upload(inputs))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    upload = CHARGE_MASTER.upload(inputs)

    assert "Broadcast" not in explain(upload)
    assert to_multiset(upload) == expected


def test_skewed_accession_triggers_adaptive_skew_join(
    spark, inputs, explain, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    exams = inputs["charge_detail"]
    skewed_df = exams.withColumn("acc", F.lit("PLACEHOLDER"))

    resent_df = duplicates.find_resent_exams(
        workspace.materialize(union_all([exams, skewed_df, skewed_df, skewed_df]))
    )

    assert max(row.exam_rows for row in resent_df.collect()) == 3 * exams.count()
    assert "skew=true" in explain(resent_df)


def test_top_n_limit_is_applied_before_shuffle(inputs, explain):
    history = inputs["upload_history"]
    exams = inputs["charge_detail"]

    for ranked_df in (
        reports.get_top_codes(history),
        estimates.stratified_sample(exams),
    ):
        assert count_operators(explain(ranked_df), "WindowGroupLimit") == 2


def test_materialize_writes_to_configured_shared_folder(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(workspace.SHARED_FOLDER_SETTING, str(tmp_path))

    materialized_df = workspace.materialize(spark.range(3))

    assert materialized_df.count() == 3 and all(
        str(tmp_path) in file for file in materialized_df.inputFiles()
    )


def test_shared_folder_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
