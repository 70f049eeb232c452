"""Tests of approximations against exact results and models against held-out data. Hand-built rows are synthetic."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargetally.models.bundles import find_frequent_bundles, find_missing_companions
from chargetally.models.clusters import cluster_resources
from chargetally.models.codes import suggest_cpts
from chargetally.models.forecasts import forecast_daily_volumes
from chargetally.models.linkage import link_log_entries, link_operating_room_exams
from chargetally.models.resources import suggest_modalities
from chargetally.plans.estimates import stratified_sample
from chargetally.queries import models
from chargetally.queries.sql import DAILY_CTES, EXAMS_CTES
from chargetally.sinks.tables import read_latest_snapshot
from chargetally.sources.inputs import Inputs
from tests.builders import to_multiset, exam, make_dataframe, run_sql
from tests.plan_metrics import count_broadcast_rows, count_shuffled_rows


def run_exact_query(folder, query):
    return list(
        to_multiset(
            run_sql(folder, f"WITH {EXAMS_CTES}, {DAILY_CTES} {query}")
        ).elements()
    )


@pytest.fixture(params=["larger_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_patient_counts_are_within_five_percent(spark, folder):
    query = """SELECT feed, batch_id, count(*), count(DISTINCT mrn) FROM exams WHERE trim(mrn, '0') <> ''
                   GROUP BY CUBE (feed, batch_id)"""
    exact_counts = {row[:3]: row[3] for row in run_exact_query(folder, query)}

    approx_counts = {
        row[:3]: row[3] for row in models.approx_patient_counts(spark, folder).collect()
    }

    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, folder):
    lags_by_batch = defaultdict(list)
    query = "SELECT feed, batch_id, received_at::DATE - service_day FROM exams WHERE service_day IS NOT NULL"
    for feed, batch_id, lag in run_exact_query(folder, query):
        lags_by_batch[feed, batch_id].append(lag)

    rows = models.approx_lag_quantiles(spark, folder).collect()

    assert {row[:2]: row.exams for row in rows} == {
        batch: len(values) for batch, values in lags_by_batch.items()
    }
    for row in rows:
        values = np.array(lags_by_batch[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.005 and (
                values <= estimate
            ).mean() >= quantile - 0.005


def test_audit_sample_is_complete_uniform_and_deterministic(spark, folder):
    accessions_by_batch = defaultdict(list)
    for feed, batch_id, acc in sorted(
        run_exact_query(
            folder, "SELECT DISTINCT feed, batch_id, acc FROM exams WHERE acc <> ''"
        )
    ):
        accessions_by_batch[feed, batch_id].append(acc)
    exams_df = Inputs.in_folder(spark, folder)["charge_detail"]

    rows = models.audit_sample(spark, folder).collect()

    sample_sizes = Counter(row[:2] for row in set(rows))
    assert sample_sizes == {
        batch: min(25, len(accessions))
        for batch, accessions in accessions_by_batch.items()
    }
    assert all(
        row[3:]
        == (
            len(accessions_by_batch[row[:2]]),
            len(accessions_by_batch[row[:2]]) / sample_sizes[row[:2]],
        )
        for row in rows
    )
    ranks = [
        (accessions_by_batch[row[:2]].index(row.acc) + 0.5) / row.population
        for row in rows
    ]
    assert abs(np.mean(ranks) - 0.5) < 1.5 / math.sqrt(len(rows))
    assert to_multiset(
        stratified_sample(exams_df.union(exams_df).repartition(5))
    ) == to_multiset(rows)
    assert to_multiset(stratified_sample(exams_df, size=2, seed=1)) != to_multiset(
        stratified_sample(exams_df, size=2)
    )


def test_large_baskets_count_toward_support_without_itemset_explosion(spark, tmp_path):
    regular_rows = [
        exam("a", "b", "c" if n < 4 else "", acc=f"A{n}") for n in range(19)
    ]
    single_item_rows = [
        exam(f"x{n}", acc=f"S{n}-{copy}") for n in range(60) for copy in range(5)
    ]
    large_basket_rows = [
        exam(code, acc="HUGE")
        for code in ["a", "b", "c", *(f"x{n}" for n in range(60))]
    ]
    missing_companion_rows = [
        exam(code, acc="LACKING") for code in ["a", *(f"x{n}" for n in range(60))]
    ]
    exams_df = make_dataframe(
        spark,
        "charge_detail",
        regular_rows + single_item_rows + large_basket_rows + missing_companion_rows,
    )

    bundles_df = find_frequent_bundles(exams_df).select("bundle", "baskets")
    suggestions_df = find_missing_companions(exams_df, str(tmp_path))

    assert to_multiset(bundles_df) == to_multiset(
        [("a|b", 20), ("a|c", 5), ("b|c", 5), ("a|b|c", 5)]
    )
    assert to_multiset(suggestions_df) == to_multiset([("LACKING", "b", "a", 20 / 21)])
    rules_df = read_latest_snapshot(spark, f"{tmp_path}/companion_rules").drop(
        "confidence"
    )
    assert to_multiset(rules_df) == to_multiset(
        [("a", "b", 21, 20), ("b", "a", 20, 20)]
    )


def test_forecast_beats_weekday_mean_on_holdout_month(spark, folder):
    volumes = {
        row[:3]: row[3] for row in run_exact_query(folder, "SELECT * FROM daily")
    }
    start_date = date(2022, 1, 1)
    holdout_days = [start_date + timedelta(n) for n in range(31)]
    baseline_days = [start_date - timedelta(n) for n in range(1, 57)]
    expected = [
        (*department, day, volumes.get((*department, day), 0), weekday_total / 8)
        for department in {key[:2] for key in volumes if key[2] < start_date}
        for day in holdout_days
        for weekday_total in [
            sum(
                volumes.get((*department, past_day), 0)
                for past_day in baseline_days
                if past_day.weekday() == day.weekday()
            )
        ]
    ]

    rows = models.volume_forecast(spark, folder).collect()

    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    actual, baseline, forecast = np.array([row[3:] for row in rows]).T
    assert (forecast >= 0).all()
    assert ((forecast - actual) ** 2).sum() <= ((baseline - actual) ** 2).sum()
    assert (
        abs(forecast.sum() - actual.sum())
        <= abs(baseline.sum() - actual.sum()) + 0.35 * actual.sum()
    )


def test_forecast_has_no_leakage_from_holdout_month(spark, sample_tables):
    history_df = Inputs.in_folder(spark, sample_tables)["upload_history"]

    with_holdout_df, without_holdout_df = (
        forecast_daily_volumes(df, date(2022, 1, 1), 31).drop("actual")
        for df in (history_df, history_df.where("start_date NOT LIKE '%2022'"))
    )

    assert to_multiset(with_holdout_df) == to_multiset(without_holdout_df)


def test_modalities_are_predicted_from_other_resources(spark, larger_tables):
    rows = models.modality_suggestion(spark, larger_tables).collect()

    line_counts = run_exact_query(
        larger_tables,
        "SELECT resource_code, count(*) FROM lines WHERE resource_code <> '' GROUP BY ALL",
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(line_counts)
    assert all(row.suggested_modality and 0 <= row.confidence <= 1 for row in rows)
    labelled_rows = [
        row for row in rows if row.known_modality and row.charge_lines >= 30
    ]
    is_correct = [row.known_modality == row.suggested_modality for row in labelled_rows]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.95


def test_modality_suggestion_has_no_leakage_from_own_label(spark):
    code_by_resource = {"A": "ct", "B": "ct", "C": "mr", "D": "new", "E": "mr"}
    exams_df = make_dataframe(
        spark,
        "charge_detail",
        [
            exam(code, resource_code=resource)
            for resource, code in code_by_resource.items()
        ],
    )

    def get_suggestions(*labels):
        rows = suggest_modalities(
            exams_df, make_dataframe(spark, "modality_map", labels)
        ).collect()
        return {row.resource_code: row[2:] for row in rows}

    other_labels = [("B", "CT"), ("B", None), ("C", "MR"), ("E", "MR"), ("E", "CT")]
    with_correct_label = get_suggestions(("A", "CT"), *other_labels)
    with_wrong_label = get_suggestions(("A", "XR"), *other_labels)
    with_single_label = get_suggestions(("A", "CT"))

    assert with_correct_label["A"][1:] == pytest.approx(
        with_wrong_label["A"][1:]
    ) and with_wrong_label["A"][:2] == ("XR", "CT")
    assert with_correct_label["E"][:2] == (None, "MR") and with_correct_label["D"][
        1
    ] in ("CT", "MR")
    assert with_single_label["A"] == ("CT", None, 0) and with_single_label["D"] == (
        None,
        "CT",
        1,
    )


def test_resources_are_assigned_to_nearest_centroid(spark, sample_tables):
    query = "SELECT resource_code, charge_code, count(*) AS n FROM lines WHERE resource_code <> '' GROUP BY ALL"
    counts = run_sql(sample_tables, f"WITH {EXAMS_CTES} {query}").to_pandas()
    counts = counts.pivot(
        index="resource_code", columns="charge_code", values="n"
    ).fillna(0)
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result_df = models.resource_clusters(spark, sample_tables)

    assignments = result_df.toPandas().set_index("resource_code").loc[profiles.index]
    centroids = profiles.groupby(assignments.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(1, 11)) and result_df.count() == len(
        profiles
    )
    assert (assignments.charge_lines == counts.sum(axis=1)).all()
    assert np.allclose(
        assignments.distance,
        distances[range(len(assignments)), assignments.cluster_no - 1],
        atol=1e-7,
    )
    assert (assignments.distance <= 1.05 * distances.min(axis=1) + 0.001).all()
    assert to_multiset(
        cluster_resources(
            Inputs.in_folder(spark, sample_tables)["charge_detail"].repartition(3)
        )
    ) == to_multiset(result_df)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    codes_by_resource = {
        "A": "a",
        "B": "aa",
        "C": "ab",
        "D": "abab",
        "E": "abb",
        "F": "",
    }
    exams_df = make_dataframe(
        spark,
        "charge_detail",
        [
            exam(*codes, resource_code=resource)
            for resource, codes in codes_by_resource.items()
        ],
    )

    rows = cluster_resources(exams_df).collect()

    clusters = {
        "".join(sorted(row.resource_code for row in rows if row.cluster_no == n))
        for n in (1, 2, 3)
    }
    assert clusters == {"AB", "CD", "E"} and all(row.distance < 1e-6 for row in rows)


def test_cpt_suggestions_meet_recall_and_per_basis_precision_thresholds(
    spark, larger_tables
):
    inputs = Inputs.in_folder(spark, larger_tables)
    holdout_df = inputs["cdm_wide"].where(
        "pmod(hash(charge_code), 10) = 0 AND general_cpt4_code IS NOT NULL"
    )
    ground_truth = set(
        to_multiset(holdout_df.select("charge_code", "general_cpt4_code"))
    )
    holdout_codes = sorted({code for code, _ in ground_truth})
    masked_cpt = F.when(
        ~F.col("charge_code").isin(holdout_codes), F.col("general_cpt4_code")
    )
    unprefixed_code = F.regexp_extract("charge_code_out", "[0-9]{3}([0-9]*)", 1)
    tables = {
        "charge_detail": inputs["charge_detail"],
        "cdm_wide": inputs["cdm_wide"].withColumn("general_cpt4_code", masked_cpt),
        "cdm_narrow": inputs["cdm_narrow"].where(~unprefixed_code.isin(holdout_codes)),
    }
    remaining_cpts = {
        cpt for (cpt,) in to_multiset(tables["cdm_wide"].select("general_cpt4_code"))
    }
    recoverable_codes = {code for code, cpt in ground_truth if cpt in remaining_cpts}

    rows = [
        row
        for row in suggest_cpts(tables).collect()
        if row.charge_code in holdout_codes
    ]

    is_correct = {
        row: (row.charge_code, row.suggested_cpt) in ground_truth for row in rows
    }
    is_recovered = [
        is_correct[row] for row in rows if row.charge_code in recoverable_codes
    ]
    assert len(is_recovered) > 30 and np.mean(is_recovered) >= 0.9
    for basis in {row.basis for row in rows} - {None}:
        assert (
            np.mean([is_correct[row] for row in rows if row.basis == basis]) >= 0.8
        ), basis


def test_suggests_cpt_by_matching_code_or_description(spark):
    description = "CT HEAD AND NECK WITH THIN SLICES"
    cdm_rows = [
        ("0100", description, "1", "A"),
        ("2", f"{description} LEFT", "1", None),
        ("3", "MR KNEE", "1", "B"),
        ("4", None),
    ]
    cdm_rows.append(("6", "MR KNEE ANGIO", "1", None))
    billed_codes = [["100"], ["2"], ["4"], ["3", "dye"], ["5", "dye"], ["6"]]
    rows_by_table = {
        "cdm_wide": [
            *cdm_rows,
            ("dye", "CONTRAST", "1", "D"),
            (None, f"{description} LEFT", "1", "X"),
        ],
        "cdm_narrow": [("2314 ", " C", "")],
        "charge_detail": [exam(*codes, feed="cdm") for codes in billed_codes],
    }

    suggestions_df = suggest_cpts(
        {
            name: make_dataframe(spark, name, rows)
            for name, rows in rows_by_table.items()
        }
    )

    assert to_multiset(
        suggestions_df.select("charge_code", "suggested_cpt", "basis")
    ) == to_multiset(
        [
            ("100", "A", "same_code"),
            ("2", "A", "description"),
            ("4", "C", "same_code"),
            ("5", None, None),
            ("6", None, None),
        ]
    )


@pytest.mark.parametrize(
    ("table", "link", "recall"),
    [("or_exams", link_operating_room_exams, 0.95), ("or_log", link_log_entries, 0.75)],
)
def test_linkage_meets_recall_and_per_rule_precision_thresholds(
    spark, larger_tables, table, link, recall
):
    operating_room_df = spark.read.parquet(f"{larger_tables}/{table}.parquet").where(
        "trim(acc) RLIKE '^A[0-9]{10}$'"
    )
    masked_df = operating_room_df.withColumns({"exam": F.trim("acc"), "acc": F.lit("")})
    charged_accessions = {
        acc for (acc,) in run_exact_query(larger_tables, "SELECT acc FROM exams")
    }

    rows = link(
        masked_df, Inputs.in_folder(spark, larger_tables)["charge_detail"]
    ).collect()

    linked_rows = [row for row in rows if row.linked_acc]
    assert (
        np.mean(
            [
                row.linked_acc == row.exam
                for row in rows
                if row.exam in charged_accessions
            ]
        )
        >= recall
    )
    assert np.mean([row.linked_acc == row.exam for row in linked_rows]) >= 0.9
    for rule in {row.rule for row in linked_rows}:
        assert (
            np.mean(
                [row.linked_acc == row.exam for row in linked_rows if row.rule == rule]
            )
            >= 0.8
        ), rule


def test_linkage_tolerates_typos_and_ignores_placeholder_mrns(spark):
    charge_rows = [
        exam(mrn="0012345", pat_name="ROE, JO", acc="A1"),
        exam(mrn="777", pat_name="POE, AL", acc="A2"),
    ]
    charge_rows += [
        exam(mrn="999", pat_name=f"WALK-IN {letter}, {letter}", acc="A3")
        for letter in "XY"
    ]
    expected_links = {
        ("12345 ", 'Roe, Jo "Joey"', "1/3/2022 10:00"): ("A1", "number_and_name"),
        ("0012354", "ROE, JO", "2022-01-03"): ("A1", "name_and_similar_number"),
        ("777", "POW, AL", "01/03/2022"): ("A2", "number_and_part_of_name"),
        ("777", None, "01/03/2022"): ("A2", "number_only"),
        ("0000", "POE, AL", "01/03/2022"): ("A2", "name_only"),
        ("4568", "POE, AL", "01/03/2022"): (None, None),
        ("999", "OTHER, Z", "01/03/2022"): (None, None),
        ("777", "POE, AL", "01/04/2022"): (None, None),
        (None, None, None): (None, None),
    }
    or_exam_rows = [
        exam(mrn=mrn, pat_name=name, exam_date=day, acc=" ")
        for mrn, name, day in expected_links
    ]

    links_df = link_operating_room_exams(
        make_dataframe(spark, "or_exams", [*or_exam_rows, exam()]),
        make_dataframe(spark, "charge_detail", charge_rows),
    )

    actual_df = links_df.select("mrn", "pat_name", "exam_date", "linked_acc", "rule")
    assert to_multiset(actual_df) == to_multiset(
        (*key, *link) for key, link in expected_links.items()
    )


def test_log_linkage_tolerates_typos_in_every_field_without_matching_relatives(spark):
    charge_rows = [
        exam(
            mrn="0012345",
            pat_name="SAMPLE, JORDAN",
            acc="A0000000001",
            exam_date="2022-01-13",
        )
    ]
    expected_links = {
        ("12-345", "jordan sample", "1-13-22", "pending"): ("number_and_name", 0),
        ("12345", "OTHER-SAMPLE, JORDAN", "13/01/2022", "001"): (
            "number_and_part_of_name",
            0,
        ),
        ("12354", "SMAPLE, JORDAN", "01/14/2022", "A000"): (
            "similar_number_and_name",
            1,
        ),
        ("1235", "SAMPLE, JO", "01/13/2022", "?"): ("similar_number_and_name", 0),
        ("12345", "UNKNOWN", "01/13/2022", None): ("number_only", 0),
        ("0000", "SAMPLE, JORDEN", "01/13/2022", ""): ("similar_name_only", 0),
        ("12346", "SAMPLE, ROBIN", "01/13/2022", ""): (None, None),
        ("12345", "UNKNOWN", "01/14/2022", ""): (None, None),
        ("12345", "SAMPLE, JORDAN", "01/15/2022", ""): (None, None),
        ("12345", "SAMPLE, JORDAN", "31/31/2022", ""): (None, None),
    }
    log_rows = [
        exam(mrn=mrn, pat_name=name, exam_date=day, acc=acc)
        for mrn, name, day, acc in expected_links
    ]

    links_df = link_log_entries(
        make_dataframe(spark, "or_log", log_rows + charge_rows),
        make_dataframe(spark, "charge_detail", charge_rows),
    )

    actual_df = links_df.select("mrn", "pat_name", "exam_date", "rule", "days_apart")
    assert to_multiset(actual_df) == to_multiset(
        (*entry[:3], *link) for entry, link in expected_links.items()
    )


def make_exams_with_same_given_name(count):
    surnames = (
        f"{n:04}".translate(str.maketrans("0123456789", "ABCDEFGHIK"))
        for n in range(count)
    )
    return [
        exam(
            mrn=str(1_234_567 + 7919 * n),
            pat_name=f"{surname}, JORDAN",
            acc=f"A{n + 1:010}",
        )
        for n, surname in enumerate(surnames)
    ]


def test_log_entry_blocking_keys_are_not_broadcast(spark):
    charge_rows = make_exams_with_same_given_name(100)
    log_rows = [row | {"exam": row["acc"], "acc": ""} for row in charge_rows]

    links_df = link_log_entries(
        make_dataframe(spark, "or_log", log_rows),
        make_dataframe(spark, "charge_detail", charge_rows),
    )

    assert {row.exam: row.linked_acc for row in links_df.collect()} == {
        row["acc"]: row["acc"] for row in charge_rows
    }
    assert count_broadcast_rows(links_df) < 2 * len(log_rows)


def test_records_with_same_given_name_are_not_shuffled_per_blocking_key(spark):
    charge_rows = make_exams_with_same_given_name(1000)
    or_exam_rows = [charge_rows[0] | {"mrn": "1234576", "acc": ""}]

    links_df = link_operating_room_exams(
        make_dataframe(spark, "or_exams", or_exam_rows),
        make_dataframe(spark, "charge_detail", charge_rows),
    )

    assert [(row.linked_acc, row.rule) for row in links_df.collect()] == [
        ("A0000000001", "name_and_similar_number")
    ]
    assert count_shuffled_rows(links_df) < 5 * len(charge_rows)


def test_charge_records_are_shuffled_about_once_despite_name_skew(spark):
    charge_rows = make_exams_with_same_given_name(3000)
    or_exam_rows = [charge_rows[0] | {"mrn": "1234576", "acc": ""}]

    links_df = link_operating_room_exams(
        make_dataframe(spark, "or_exams", or_exam_rows),
        make_dataframe(spark, "charge_detail", charge_rows),
    )

    assert [(row.linked_acc, row.rule) for row in links_df.collect()] == [
        ("A0000000001", "name_and_similar_number")
    ]
    assert count_shuffled_rows(links_df) < 1.1 * len(charge_rows)


@pytest.mark.parametrize("slots", [1, 1000])
def test_skewed_day_split_across_tasks_links_correctly_even_with_saturated_filter(
    spark, monkeypatch, slots
):
    monkeypatch.setattr("chargetally.models.linkage._RECORDS_PER_TASK", 10)
    monkeypatch.setattr("chargetally.models.linkage._MAX_SLOTS", slots)
    charge_rows = make_exams_with_same_given_name(60)
    charge_rows += [
        exam(mrn="777", pat_name="POE, AL", acc=acc)
        for acc in ("A3", "A2", "A2", " A2", "A4")
    ]
    charge_rows += [
        exam(mrn="999", pat_name=f"WALK-IN, {letter}", acc="A5") for letter in "UVWXYZ"
    ]
    expected_links = {
        ("777", "POE, AL"): ("A2", "number_and_name", 3),
        (None, "POW, AL"): ("A2", "similar_name_only", 3),
        ("1234576", "AAAA, JORDAN"): ("A0000000001", "name_and_similar_number", 1),
        ("1234576", "AAAZ, JORDAN"): ("A0000000001", "similar_number_and_name", 1),
        (None, "AAAZ, JORDAN"): (None, None, None),
        ("999", None): (None, None, None),
    }
    or_exam_rows = [
        exam(mrn=mrn, pat_name=name, acc="") for mrn, name in expected_links
    ]

    links_df = link_operating_room_exams(
        make_dataframe(spark, "or_exams", or_exam_rows),
        make_dataframe(spark, "charge_detail", charge_rows),
    )

    actual_df = links_df.select("mrn", "pat_name", "linked_acc", "rule", "candidates")
    assert to_multiset(actual_df) == to_multiset(
        (*key, *link) for key, link in expected_links.items()
    )


def test_exams_on_days_without_charges_are_returned_unlinked(spark):
    or_exams_df = make_dataframe(
        spark, "or_exams", [exam(acc="", exam_date="2022-06-01")]
    )

    links_df = link_operating_room_exams(
        or_exams_df, make_dataframe(spark, "charge_detail", [exam()])
    )

    assert [(row.or_rows, row.linked_acc) for row in links_df.collect()] == [(1, None)]
