import math
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from paytally import tables
from paytally.learning import (
    cheque_clearing,
    expected_pay,
    funding_forecast,
    movement_codes,
    suspicious_payees,
)
from paytally.operators.runs import find_live_runs, collect_run_ids
from paytally.sources.warehouse import Replace
from tests.support import (
    cheque,
    employee,
    live,
    make_movement,
    total,
    make_transfer,
    values,
)


def test_code_classifier_trains_and_saved_model_scores_new_movements(sample):
    labeled_df = sample.run(movement_codes.learn_movement_codes).filter("codigo != ''")
    is_correct = values(labeled_df, "predicted = codigo")
    assert len(is_correct) >= 200 and sum(is_correct) >= 0.9 * len(is_correct)
    reported_correct = sample.rows(movement_codes.ACCURACY, "cases * accuracy")
    assert sum(reported_correct) == pytest.approx(sum(is_correct))

    texts = [" pago DOC. propio:1\t", "Pago doc. Propio:77", None, "", "never seen"]
    new_df = sample.spark.createDataFrame(
        [(text, 5, 0) for text in texts], "concepto string, cargo int, abono int"
    )
    predictions = {
        row.concepto: row[-2:]
        for row in movement_codes.predict_codes(sample.books, new_df).collect()
    }
    assert (
        predictions[texts[0]] == predictions[texts[1]]
        and predictions[texts[0]][0] == "439"
    )
    assert predictions[None] == predictions[""]
    assert all(
        code and 0 <= confidence <= 1 for code, confidence in predictions.values()
    )


def test_predicts_no_code_without_training_data(office):
    office.put(tables.MOVEMENTS, make_movement(1, "2024-01-01"))
    predictions_df = office.run(movement_codes.learn_movement_codes)
    assert values(predictions_df, "predicted", "confidence") == [(None, None)]


@pytest.mark.parametrize(
    ("job", "errors", "residual", "most"),
    [
        (
            cheque_clearing.predict_cheque_clearing,
            cheque_clearing.ERRORS,
            "actual_days - predicted_days",
            0.85,
        ),
        (expected_pay.learn_expected_pay, expected_pay.ERRORS, "residual", 0.4),
        (
            funding_forecast.forecast_payroll_funding,
            funding_forecast.ERRORS,
            "actual - forecast",
            1.1,
        ),
    ],
    ids=["cheque_clearing", "expected_pay", "funding_forecast"],
)
def test_holdout_mae_is_within_allowed_ratio_of_baseline(
    sample, job, errors, residual, most
):
    abs_errors = [
        abs(error) for error in values(sample.run(job), residual) if error is not None
    ]
    [(num_cases, model_mae, baseline_mae)] = sample.rows(errors)
    assert (num_cases, model_mae) == (
        len(abs_errors),
        pytest.approx(sum(abs_errors) / len(abs_errors)),
    )
    assert model_mae <= most * baseline_mae


def test_holdout_pay_does_not_leak_into_forecast(sample):
    before_df = sample.run(funding_forecast.forecast_payroll_funding)
    holdout_run_ids = collect_run_ids(
        find_live_runs(sample.books.read(tables.RUNS)).join(
            before_df, ["anio", "quincena"], "semi"
        )
    )
    inflated_pay = when(col("ctrl_idx").isin(holdout_run_ids), 3).otherwise(1) * col(
        "liquido"
    )
    sample.books.publish(
        Replace(
            tables.TOTALS,
            sample.books.read(tables.TOTALS).withColumn("liquido", inflated_pay),
        )
    )
    after_df = sample.run(funding_forecast.forecast_payroll_funding)
    assert values(after_df, "quincena", "nomina", "forecast", "actual") == values(
        before_df, "quincena", "nomina", "forecast", "3 * actual"
    )


def test_forecast_includes_paused_payroll_and_excludes_new_payroll(office):
    office.put(
        tables.CLASSES, *({"id_universo": name, "nombre_nomina": name} for name in "AB")
    )
    office.put(tables.EMPLOYEES, employee(1), employee(2, id_universo="B"))
    office.put(tables.RUNS, *(live(run_id, f"{run_id:02}") for run_id in range(1, 5)))
    office.put(tables.TOTALS, total(1, 1, -5), total(4, 1, 8), total(3, 2, 9))
    forecast_df = office.run(funding_forecast.forecast_payroll_funding)
    assert values(forecast_df) == [(2024, "03", "A", 0, 0.0), (2024, "04", "A", 8, 0.0)]


def test_unknown_payees_fall_back_to_global_clearing_time(office):
    def make_issued_cheque(number: int, payee_id: int, issue_date: str) -> dict:
        return cheque(number, id_empleado=payee_id, fec_cheque=issue_date)

    train_cheques = [
        make_issued_cheque(n, payee_id, "2024-01-01")
        for n, payee_id in ((1, 5), (2, 6), (3, 0))
    ]
    holdout_cheques = [
        make_issued_cheque(n, payee_id, "2024-09-01")
        for n, payee_id in ((7, 5), (8, 0), (9, 99))
    ]
    office.put(
        tables.CHEQUES,
        *train_cheques,
        *holdout_cheques,
        *[make_issued_cheque(10, 5, "2024-09-01")] * 2,
    )
    clearing_dates = {
        1: "2024-01-02",
        2: "2024-01-05",
        3: "2024-01-31",
        7: "2024-08-01",
    }
    office.put(
        tables.MOVEMENTS,
        *(
            make_movement(n, day, cheque=n, codigo="875")
            for n, day in clearing_dates.items()
        ),
    )
    results = values(
        office.run(cheque_clearing.predict_cheque_clearing),
        "actual_days",
        "predicted_days",
    )
    assert (
        results[1:] == [(None, 4), (None, 4)]
        and results[0][0] is None
        and 1 < results[0][1] < 2
    )


def test_pay_is_estimated_for_unknown_employees_and_codes(office):
    salary_levels = {1: "LOW", 2: "HIGH", 3: "NEW", 4: None}
    office.put(
        tables.EMPLOYEES,
        *(employee(n, id_nivel_salarial=code) for n, code in salary_levels.items()),
    )
    office.put(
        tables.RUNS, live(1, paid="2024-01-15"), live(2, "02", paid="2024-01-31")
    )
    gross_pay = {(1, 1): 100, (1, 2): 400, (1, 4): -50} | {
        (2, emp_id): 100 for emp_id in range(1, 6)
    }
    office.put(
        tables.TOTALS,
        *(total(*key, 0) | {"percepciones": pay} for key, pay in gross_pay.items()),
    )
    predictions_df = office.run(
        expected_pay.learn_expected_pay, cutoff=date(2024, 1, 20)
    )
    predicted_pay = dict(values(predictions_df, "id_empleado", "expected"))
    assert (predicted_pay[1], predicted_pay[2]) == pytest.approx((100, 400), rel=0.01)
    assert len(predicted_pay) == 5 and all(map(math.isfinite, predicted_pay.values()))


def test_injected_fraud_cases_rank_highest(office):
    employee_ids, run_ids = range(1, 41), range(1, 9)
    office.put(tables.EMPLOYEES, *map(employee, employee_ids))
    office.put(tables.RUNS, *(live(run_id, f"{run_id:02}") for run_id in run_ids))
    net_pay = {
        (run_id, emp_id): 100 + run_id for run_id in run_ids for emp_id in employee_ids
    } | {(4, 7): 900}
    accounts = {key: f"A{key[1]}" for key in net_pay} | {(4, 7): "A9"}
    office.put(tables.TOTALS, *(total(*key, net) for key, net in net_pay.items()))
    transfers = (
        make_transfer(
            run_id * 100 + emp_id,
            emp_id,
            net,
            f"{run_id:02}",
            num_cuenta=accounts[run_id, emp_id],
        )
        for (run_id, emp_id), net in net_pay.items()
    )
    office.put(tables.TRANSFERS, *transfers)
    office.put(tables.CHEQUES, cheque(1, ctrl_idx=2, id_empleado=20, monto=102))
    ranked_df = office.run(suspicious_payees.rank_suspicious_payees)
    assert values(ranked_df, "rank") == list(employee_ids)
    assert values(
        ranked_df.filter("score > 0"), "rank", "id_empleado", "main_reason"
    ) == [
        (1, 7, "unusual_payments"),
        (2, 20, "periods_overpaid"),
        (3, 9, "account_sharers"),
    ]
