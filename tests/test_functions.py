from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from paytally.functions import banking, labels, parsing, text
from tests.support import parse_date

CASES = {
    parsing.to_long: {
        " 17.9\t": 17,
        "-0.5": 0,
        "+007": 7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "1e3", "1.", ".5", "1 2", "١٢", "7 ", "", None]
        ),
    },
    parsing.to_int: {"12.7": 12, "2147483648": None},
    parsing.to_double: {"1.50": 1.5, **dict.fromkeys(["2%", "NaN", "9" * 400])},
    parsing.to_money: {
        "2.345": Decimal("2.35"),
        "-2.345": Decimal("-2.35"),
        "0." + "9" * 50: Decimal(1),
        **dict.fromkeys(["1,200", "9999999999999999.995"]),
    },
    parsing.to_bank_amount: {"-1,200.50": Decimal("-1200.50"), ",": None},
    parsing.is_number: {"9" * 40: True, "NO.": False, None: False},
    parsing.to_iso_date: {
        "2024-2-9": parse_date("2024-02-09"),
        " 2024-02-29 23:59:59": parse_date("2024-02-29"),
        **dict.fromkeys(
            ["2023-02-29", "2024-02", "2024-02-09T10", "09/02/2024", "0000-01-01"]
        ),
    },
    parsing.to_dmy_date: {
        "05/01/2024": parse_date("2024-01-05"),
        "\t5-1-2024 8:30": parse_date("2024-01-05"),
        **dict.fromkeys(
            ["30/02/1990", "5/1-2024", "5/1/24", "2024-01-05", "1T/01/2024"]
        ),
    },
    parsing.to_pay_date: {
        "5/1/99": parse_date("2099-01-05"),
        "5/1/2024": parse_date("2024-01-05"),
        "5/1/202": None,
    },
    text.non_blank: {"\t a b\r\n": "a b", " \n": None, " ": " "},
    text.comparable_name: {
        " Peña-gÜero,  Ána ": "PENA GUERO ANA",
        "Ñu": "NU",
        "1 ?": "",
    },
    banking.extract_cheque_number: {
        "Cheque Camara: 0042": 42,
        "DEPOSITO": 0,
        None: 0,
        **dict.fromkeys(["REF: ABC", "REF:", "A:1:2"]),
    },
}


def evaluate_expression(spark, expression, *rows) -> list:
    columns = {f"c{index}": list(column) for index, column in enumerate(zip(*rows))}
    df = spark.createDataFrame(pa.table(columns))
    return [row[0] for row in df.select(expression(*map(col, columns))).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parses_only_supported_formats(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate_expression(spark, function, *zip(cases)))) == cases


def test_classify_movement_uses_first_matching_rule(spark):
    cases = {
        ("ABONO LIQUIDACION Propio:7", -5): "880",
        ("Camara:7", -5): "875",
        ("Propio:7", -5): "439",
        ("Propio:7", 5): "438",
        ("Devolucion Camara:7", 5): "874",
        ("Camara", -5): "",
        ("CAMARA:7", -5): "",
        ("Propio:7", None): "",
        (None, 5): "",
    }
    assert evaluate_expression(spark, banking.classify_movement, *cases) == list(
        cases.values()
    )


def test_extract_tagged_always_skips_one_character_after_tag(spark):
    lines = [("CUENTA: 0011",), ("X CUENTA:0011",), ("CUENTA:",), ("BANCO",)]
    extracted = evaluate_expression(
        spark, lambda line: banking.extract_tagged(line, "CUENTA:"), *lines
    )
    assert extracted == ["0011", "011", "", None]


def test_payment_labels(spark):
    payments = [("01", None), (None, 9), ("01", 9), (None, None)]
    assert evaluate_expression(spark, labels.payment_method, *payments) == [
        "TRF",
        "CHE",
        "9",
        "SIN REF",
    ]
    assert evaluate_expression(spark, labels.payment_reference, *payments) == [
        "01",
        "9",
        "01",
        None,
    ]
    statuses = evaluate_expression(spark, labels.payment_reference_status, *payments)
    assert statuses == ["REFER OK", "REFER OK", "9", "SIN REFER"]


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.decimals(-(10**15), 10**15, places=3), min_size=20, max_size=40))
def test_format_money_round_trips_with_half_up_rounding(spark, amounts):
    amounts = [Decimal("0.000"), Decimal("-1234.500"), Decimal("2.345"), *amounts]
    formatted = evaluate_expression(spark, labels.format_money, *zip(amounts))
    assert formatted[:3] == [".00".rjust(14), "-1,234.50".rjust(14), "2.35".rjust(14)]
    assert [Decimal(value.replace(",", "")) for value in formatted] == [
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts
    ]
