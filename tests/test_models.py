"""Test the models against baselines, exact optima and held-out labels."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from claimtally.functions.fields import MEDICAL_FIELDS
from claimtally.models import kmeans
from claimtally.models.claim_type import ClaimTypeModel
from claimtally.models.expected_paid import ExpectedPaidModel
from claimtally.models.invalid_odds import FACTOR_COLUMNS, estimate_invalid_odds_ratios
from claimtally.models.local_codes import map_local_codes
from claimtally.models.logistic import fit_logistic
from claimtally.models.unusual_claims import score_claims
from claimtally.operators.code_lookup import prepare_coded_lines
from claimtally.plans import learning
from claimtally.plans.shared_sql import STATUS_CTES
from claimtally.sources.schemas import INPUT_MEDICAL, PROVIDER_REGISTRY
from claimtally.sources.stored_table import StoredTable
from claimtally.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, query, rows_of
from tests.tables import code_lists, code_sets, table


def test_claim_type_model_is_no_worse_than_per_pattern_majority_baseline(
    spark, sample_dir
):
    presence_exprs = ", ".join(
        f"coalesce({field.name} <> '', false)" for field in MEDICAL_FIELDS
    )
    ((baseline_error, training_line_count),) = query(
        sample_dir,
        f"""select sum(case when lead > 0 then visits else stays end) / sum(visits + stays), sum(trained)
        from (
            select sum(early::int * case when is_stay then 1 else -1 end) as lead, count_if(early) as trained,
                count_if(not early and is_stay) as stays, count_if(not early and not is_stay) as visits
            from (select *, ingest_datetime < '2024-07-01' as early, claim_type = 'institutional' as is_stay
                  from input_medical_claim where claim_type in ('institutional', 'professional'))
            group by {presence_exprs})""",
    )
    predictions = learning.claim_type_classifier(spark, sample_dir).collect()
    assert (
        len(predictions)
        == Warehouse(spark, sample_dir).input_medical.count() - training_line_count
    )
    assert all(0 <= row.p_institutional <= 1 for row in predictions)
    labelled = [
        row
        for row in predictions
        if row.claim_type in ("institutional", "professional")
    ]
    assert (
        np.mean([row.predicted_type != row.claim_type for row in labelled])
        <= baseline_error
    )


@pytest.mark.parametrize("label", ["institutional", "professional"])
def test_single_class_model_predicts_that_claim_type_for_unseen_patterns(spark, label):
    model = ClaimTypeModel.fit(table(spark, INPUT_MEDICAL, [{"claim_type": label}] * 3))
    assert (
        model.predict(table(spark, INPUT_MEDICAL, [{"drg_code": "1"}]))
        .first()
        .predicted_type
        == label
    )


def test_expected_paid_outperforms_global_median_rate_baseline(spark, sample_dir):
    ((baseline_error,),) = query(
        sample_dir,
        """with paid as (
            select *, ingest_datetime < '2024-07-01' as early from input_medical_claim where paid_amount > 0)
        select avg(abs(ln(paid_amount) - ln(case
            when charge_amount > 0
            then charge_amount
                * (select median(paid_amount / charge_amount) from paid where early and charge_amount > 0)
            else (select median(paid_amount) from paid where early) end)))
        from paid where not early""",
    )
    predictions = learning.missing_paid_estimate(spark, sample_dir).collect()
    errors = [
        abs(math.log(row.expected_paid / float(row.paid_amount)))
        for row in predictions
        if row.paid_amount
    ]
    assert 1000 < len(errors) < len(predictions)
    assert np.mean(errors) < baseline_error


@pytest.mark.parametrize(
    "train_until",
    [learning.TRAIN_UNTIL, datetime(2000, 1, 1)],
    ids=["trained", "no history"],
)
def test_predictions_are_finite_on_edge_case_rows(spark, awkward_dir, train_until):
    paid_predictions = learning.missing_paid_estimate(
        spark, awkward_dir, train_until
    ).collect()
    assert paid_predictions and all(
        0 < row.expected_paid < math.inf for row in paid_predictions
    )
    type_predictions = learning.claim_type_classifier(
        spark, awkward_dir, train_until
    ).collect()
    assert type_predictions and all(
        0 <= row.p_institutional <= 1 for row in type_predictions
    )


def test_expected_paid_scales_with_charge_and_falls_back_to_service_code(spark):
    prices = {"A": 10, "B": 900}
    history = [
        {"hcpcs_code": code, "paid_amount": paid, "charge_amount": 2 * paid}
        for code, paid in prices.items()
    ]
    model = ExpectedPaidModel.fit(table(spark, INPUT_MEDICAL, history * 200))
    lines_df = table(
        spark,
        INPUT_MEDICAL,
        [{"charge_amount": 50, "plan": "new"}, {"hcpcs_code": "B", "charge_amount": 0}],
    )
    assert [
        row.expected_paid for row in model.predict(lines_df).collect()
    ] == pytest.approx([25, 900], rel=0.05)


def test_odds_ratios_match_newton_reference_solution(spark, sample_dir):
    cells = query(
        sample_dir,
        f"""with {STATUS_CTES} select {", ".join(FACTOR_COLUMNS)}, count(*), count_if(status = 'invalid')
        from medical_codes where status in ('valid', 'invalid') group by all""",
    )
    actual = {
        row[:2]: row[2:]
        for row in rows_of(learning.invalid_rate_drivers(spark, sample_dir))
    }
    assert actual.keys() == {
        level for cell in cells for level in zip(FACTOR_COLUMNS, cell, strict=False)
    }
    design = np.array(
        [
            [
                1.0,
                *(
                    cell[FACTOR_COLUMNS.index(factor)] == value
                    for factor, value in actual
                ),
            ]
            for cell in cells
        ]
    )
    trials, successes = np.array([cell[3:] for cell in cells], dtype=float).T
    ridge = np.diag([0] + [0.001 * trials.sum()] * len(actual))
    beta = np.zeros(len(actual) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T * (trials * p * (1 - p)) @ design + ridge
        beta -= np.linalg.solve(
            hessian, design.T @ (trials * p - successes) + ridge @ beta
        )
    expected = np.column_stack([design.T @ trials, design.T @ successes, np.exp(beta)])[
        1:
    ]
    np.testing.assert_allclose(list(actual.values()), expected, rtol=1e-8)


def test_logistic_regression_converges_with_many_features(spark):
    rows = [([f"own {i}", f"shared {i % 3}"], 40, i % 37) for i in range(1500)] + [
        ([], 20, 5)
    ]
    fit = fit_logistic(
        spark.createDataFrame(
            rows, "features array<string>, trials long, successes long"
        ),
        0.001,
    )
    gradient = {
        None: 0.0,
        **{name: 0.002 * 60_020 * value for name, value in fit.coefficients.items()},
    }
    for features, trials, successes in rows:
        residual = (
            trials
            / (1 + math.exp(-fit.intercept - sum(map(fit.coefficients.get, features))))
            - successes
        )
        for name in (None, *features):
            gradient[name] += residual
    assert len(gradient) == 1504 and max(map(abs, gradient.values())) < 1e-5


def test_odds_ratios_are_one_if_every_code_is_valid(spark):
    lines_df = prepare_coded_lines(
        table(
            spark,
            INPUT_MEDICAL,
            [{"hcpcs_code": "A"}, {"hcpcs_code": "A", "claim_type": ""}],
        )
    )
    odds_df = estimate_invalid_odds_ratios(
        lines_df, code_lists(spark, hcpcs_level_2=["A"])
    )
    assert rows_of(odds_df.select("odds_ratio")) == [(1.0,)] * 4


def compute_best_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_distances = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(50):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def assert_good_clustering(points, labels, distances):
    points, labels = np.array(points), np.array(labels)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    np.testing.assert_allclose(
        distances, np.linalg.norm(points - centroids[labels], axis=1), atol=1e-9
    )
    assert np.square(distances).sum() <= 1.1 * compute_best_kmeans_cost(points, 5)
    return centroids


def test_provider_clusters(spark, sample_dir, tmp_path):
    rate_exprs = ", ".join(
        f"avg((status = 'invalid')::int) filter (field_name = '{f.name}')"
        for f in MEDICAL_FIELDS
    )
    profiles = query(
        sample_dir,
        f"""with {STATUS_CTES} select billing_npi, count(distinct line_no) as n, [{rate_exprs}] from medical_codes
        where billing_npi in (select npi from provider_registry) group by 1 having n >= 20 order by 1""",
    )
    actual = sorted(
        rows_of(learning.provider_error_clusters(spark, sample_dir, str(tmp_path)))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in profiles]
    centroids = assert_good_clustering(
        [row[2] for row in profiles],
        [row[2] for row in actual],
        [row[3] for row in actual],
    )
    stored_profiles = sorted(
        rows_of(StoredTable(spark, str(tmp_path / "cluster-profiles")).read())
    )
    np.testing.assert_allclose(
        [row[2:] for row in stored_profiles], centroids, atol=1e-12
    )


def test_kmeans_finds_small_distant_clusters_in_imbalanced_data(spark):
    rng = np.random.default_rng(1)
    blobs = [((0, 0), 3000), ((1, 0), 1000), ((0, 30), 4), ((30, 0), 3), ((30, 30), 5)]
    points = np.vstack(
        [rng.normal(centroid, 0.1, (size, 2)) for centroid, size in blobs]
    )
    points_df = spark.createDataFrame(
        [(point,) for point in points.tolist()], "point array<double>"
    )
    assert_good_clustering(
        *zip(*rows_of(kmeans.assign_clusters(points_df, 5)), strict=True)
    )


@pytest.mark.parametrize("values", [[], [0.1] * 3, [0.0, 0.0, 1.0, 0.3]])
def test_kmeans_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark, values):
    points_df = spark.createDataFrame(
        [([value],) for value in values], "point array<double>"
    )
    assignments = kmeans.assign_clusters(points_df, 5).collect()
    assert {row.cluster_id for row in assignments} == set(range(len(set(values))))
    assert [row.distance for row in assignments] == pytest.approx([0] * len(values))


@pytest.fixture(scope="module")
def disguised_mapping(spark, sample_dir):
    """Return the code mapping after injecting synthetic local codes in 25% of claims and a placeholder in 1% of lines."""
    warehouse = Warehouse(spark, sample_dir)
    is_held_out = "pmod(xxhash64(claim_id), 4) = 0"
    mask_exprs = {
        f.name: f"if({is_held_out} and {f.name} <> '', '~' || {f.name}, {f.name})"
        for f in MEDICAL_FIELDS
    }
    hcpcs_expr = f"if(hcpcs_code rlike '^[A-Z][0-9]{{4}}$', {mask_exprs['hcpcs_code']}, hcpcs_code)"
    medical_df = warehouse.input_medical.withColumns(
        {
            "hcpcs_code": expr(
                f"if(pmod(xxhash64(claim_id, claim_line_number), 100) = 0, 'misc', {hcpcs_expr})"
            ),
            "place_of_service_code": expr(mask_exprs["place_of_service_code"]),
            "discharge_disposition_code": expr(
                mask_exprs["discharge_disposition_code"]
            ),
        }
    )
    return map_local_codes(medical_df, warehouse.code_sets).collect()


def compute_accuracy(rows):
    assert len(rows) >= 30
    return np.mean([row.suggested_code == row.local_code[1:] for row in rows])


def test_recovers_held_out_service_codes(disguised_mapping):
    mappings = [
        row
        for row in disguised_mapping
        if row.code_system == "hcpcs_level_2" and row.local_code[0] == "~"
    ]
    assert compute_accuracy([row for row in mappings if row.claim_lines >= 10]) >= 0.9
    assert (
        compute_accuracy([row for row in mappings if (row.confidence or 0) >= 0.95])
        >= 0.9
    )


def test_suggestion_confidence_is_calibrated(disguised_mapping):
    assert all(
        (row.confidence is None) == (row.suggested_code is None)
        for row in disguised_mapping
    )
    suggestions = [
        row
        for row in disguised_mapping
        if row.suggested_code and row.local_code[0] == "~"
    ]
    for low, high in ((0, 0.4), (0.4, 0.8), (0.8, 1)):
        bin_rows = [row for row in suggestions if low <= row.confidence < high]
        assert compute_accuracy(bin_rows) == pytest.approx(
            np.mean([row.confidence for row in bin_rows]), abs=0.15
        )


def test_placeholder_shared_by_many_services_gets_no_suggestion(disguised_mapping):
    assert [
        row.suggested_code for row in disguised_mapping if row.local_code == "misc"
    ] == [None]


def test_recovers_held_out_codes_for_every_code_system(spark):
    fields = [field for field in MEDICAL_FIELDS if field.system != "provider"]
    rng, lines = np.random.default_rng(1), []
    for i in range(2400):
        # Codes correlate with the claim's latent class. Every fourth claim has a synthetic local code in one field.
        classes = {
            f.name: i % 3 if rng.random() < 0.8 else rng.integers(3)
            for f in MEDICAL_FIELDS
        }
        codes = {name: f"K{class_id}" for name, class_id in classes.items()}
        if i % 4 == 0:
            held_out_field = fields[rng.integers(len(fields))].name
            codes[held_out_field] = f"~K{i % 3}"
        lines.append(
            {
                **codes,
                "claim_id": str(i),
                "drg_code_type": rng.choice(["ms-drg", "apr-drg"]),
            }
        )
    codes_by_system = {
        system: ["K0", "K1", "K2"] for field in fields for system in field.systems
    }
    mapping_df = map_local_codes(
        table(spark, INPUT_MEDICAL, lines), code_sets(spark, **codes_by_system)
    )
    expected = [
        (system, f"~{code}", code)
        for system, codes in codes_by_system.items()
        for code in codes
    ]
    assert_same_rows(
        rows_of(mapping_df.select("code_system", "local_code", "suggested_code")),
        expected,
    )


def test_misformatted_codes_are_not_local_and_codes_without_features_get_no_suggestion(
    spark,
):
    claims = {"first": ("A1", "A1", "a.1", "", None), "second": ("mine", "A0")}
    lines = [
        {"claim_id": key, "hcpcs_code": code, "diagnosis_code_1": "D1"}
        for key in claims
        for code in claims[key]
    ]
    medical_df = table(spark, INPUT_MEDICAL, [*lines, {"hcpcs_code": "bare"}])
    mapping_df = map_local_codes(
        medical_df, code_sets(spark, hcpcs_level_2=["A0", "A1", "A1"], icd_10_cm=["D1"])
    )
    assert sorted(rows_of(mapping_df.select("local_code", "suggested_code"))) == [
        ("bare", None),
        ("mine", "A1"),
    ]


def test_encodes_codes_and_features_numerically_and_breaks_ties_lexicographically(
    spark, saved_tables
):
    claims = [
        ("B2", "D1"),
        ("A9", "d.1"),
        ("A10", "0D1"),
        ("mine", "D-1"),
        ("C3", "D2"),
    ]
    lines = [
        {"claim_id": code, "hcpcs_code": code, "diagnosis_code_1": diagnosis}
        for code, diagnosis in claims
    ]
    valid_codes = code_sets(spark, hcpcs_level_2=["C3", "B2", "A9", "A10"])
    mapping_df = map_local_codes(
        table(spark, INPUT_MEDICAL, lines), valid_codes
    ).filter("code_system = 'hcpcs_level_2'")
    assert rows_of(
        mapping_df.select("local_code", "suggested_code", "runner_up_code")
    ) == [("mine", "A10", "A9")]
    data_types = {
        data_type
        for df in saved_tables
        if "clue" in df.columns
        for _, data_type in df.dtypes
    }
    assert data_types and "string" not in data_types


def test_injected_anomalies_get_highest_scores_and_expected_signal(spark):
    base_line = {
        "claim_type": "professional",
        "charge_amount": 100,
        "paid_amount": 40,
        "billing_npi": "clinic",
    }
    services = [
        {**base_line, "hcpcs_code": f"S{n}", "revenue_center_code": f"R{n}"}
        for n in range(2)
    ]
    anomalies = {
        "department_for_service": {"revenue_center_code": "R1"},
        "paid_share_for_claim_type": {"paid_amount": 4000},
        "professional_charge_for_service": {
            "charge_amount": 10000,
            "paid_amount": 4000,
        },
        "provider_kind_in_role": {"billing_npi": "doctor"},
    }
    lines = [
        {**services[n % 2], "claim_id": f"c{n}", "diagnosis_code_1": f"D{n}"}
        for n in range(400)
    ]
    lines += [
        {**services[0], **overrides, "claim_id": signal}
        for signal, overrides in anomalies.items()
    ] * 50
    lines += [
        {**services[0], "claim_id": "unlisted", "revenue_center_code": "?"},
        {"claim_id": "empty"},
    ]
    registry = [
        {"npi": "clinic", "entity_type": "organization"},
        {"npi": "doctor", "entity_type": "individual"},
    ]
    valid_codes = code_sets(
        spark,
        hcpcs_level_2=["S0", "S1"],
        revenue_center=["R0", "R1"],
        icd_10_cm=[f"D{n}" for n in range(400)],
    )
    providers_df = table(spark, PROVIDER_REGISTRY, registry)
    scores = score_claims(
        table(spark, INPUT_MEDICAL, lines), valid_codes, providers_df
    ).collect()
    assert len(scores) == 406
    flagged = {row.claim_id: row.signal for row in scores if row.unusual_score > 1}
    assert flagged == {signal: signal for signal in anomalies}
    assert all(
        row.unusual_score == 0 for row in scores if row.claim_id not in anomalies
    )
    observations = {row.claim_id: row.observations for row in scores}
    assert [
        observations[claim_id] for claim_id in ("c0", *anomalies, "unlisted", "empty")
    ] == [5, 4, 4, 4, 4, 3, 0]


def test_observation_counts_are_exact_and_cover_every_code_field(spark):
    stay = {
        **{field.name: field.name for field in MEDICAL_FIELDS},
        "drg_code_type": "ms-drg",
        "claim_id": "stay",
    }
    long_claim = [
        {"claim_id": "long", "hcpcs_code": "hcpcs_code", "diagnosis_code_1": str(i)}
        for i in range(300)
    ]
    codes_by_system = {
        system: [*stay.values(), *map(str, range(300))]
        for field in MEDICAL_FIELDS
        for system in field.systems
    }
    registry = [
        {"npi": field.name, "entity_type": "individual", "specialty": "surgery"}
        for field in MEDICAL_FIELDS
    ]
    medical_df = table(spark, INPUT_MEDICAL, [stay, *long_claim] * 2)
    providers_df = table(spark, PROVIDER_REGISTRY, registry)
    scores_df = score_claims(
        medical_df, code_sets(spark, **codes_by_system), providers_df
    )
    # Each field except the service code yields one observation, and the provider specialty adds one more.
    assert dict(rows_of(scores_df.select("claim_id", "observations"))) == {
        "stay": len(MEDICAL_FIELDS),
        "long": 300,
    }
