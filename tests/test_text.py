import csv
import math
import random
from datetime import datetime

from pyspark.sql.functions import col

from flowsift.functions import text
from flowsift.functions.numeric import string_array
from tests.helpers import INF, make_dataframe


def apply_column_function(spark, function, values):
    result_df = make_dataframe(spark, value=values).select(function(col("value")))
    return [row[0] for row in result_df.collect()]


def test_csv_fields_match_stdlib_reader_on_random_lines(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices('ab,," ', k=rng.randint(1, 12))) for _ in range(3_000)]
    expected = [next(csv.reader([line])) for line in lines]
    assert apply_column_function(spark, text.csv_field_count, lines) == [
        len(fields) for fields in expected
    ]
    assert apply_column_function(spark, text.csv_fields, lines) == expected


def test_parses_long_quoted_field_without_truncation(spark):
    field = 'x,"' * 50_000
    assert apply_column_function(
        spark, text.csv_fields, ['1,"' + field.replace('"', '""') + '",']
    ) == [["1", field, ""]]


def test_header_names_are_normalized_and_deduplicated(spark):
    def parse_header(line):
        return text.deduplicate_names(
            text.normalize_header_names(text.csv_fields(line))
        )

    (actual,) = apply_column_function(spark, parse_header, [', a,a ,"b, c",A,a, '])
    assert actual == ["Unnamed: 0", "a", "a.1", "b, c", "A", "a.2", "Unnamed: 6"]


def test_measurement_distinguishes_numeric_missing_and_invalid_values(spark):
    valid_cases = {
        "12": 12,
        " 12.0 ": 12,
        "4e1": 40,
        "+40": 40,
        "-.5": -0.5,
        "7.": 7,
        "0": 0,
    }
    valid_cases |= {"inf": INF, "-Infinity": -INF}
    assert apply_column_function(spark, text.measurement, list(valid_cases)) == list(
        valid_cases.values()
    )
    assert (
        apply_column_function(spark, text.measurement, ["", "  ", "NaN", " nan", None])
        == [None] * 5
    )
    invalid_inputs = ["12ms", "12d", "1f", "0x1p3", "1,5", "--", "1e", "."]
    assert all(
        map(math.isnan, apply_column_function(spark, text.measurement, invalid_inputs))
    )


def test_parses_integers_without_precision_loss(spark):
    cases = {
        "80": 80,
        " 80.0 ": 80,
        "8e1": 80,
        "80.5": None,
        "http": None,
        "9007199254740993": 2**53 + 1,
        "1e30": None,
    }
    assert apply_column_function(spark, text.whole_number, list(cases)) == list(
        cases.values()
    )


def test_parses_only_valid_timestamps_in_supported_formats(spark):
    valid_cases = {
        " 2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.25": datetime(2024, 2, 29, 23, 59, 59, 250_000),
        "03/04/2024 05:06": datetime(2024, 3, 4, 5, 6),
    }
    invalid_inputs = ["2024-02-30 10:15:00", "2024-03-01 24:00:00", "14/33/2024 08:00"]
    invalid_inputs += ["2024-03-01", "2024-03-01 10:00:00Z", ""]
    assert apply_column_function(spark, text.flow_start, list(valid_cases)) == list(
        valid_cases.values()
    )
    assert apply_column_function(spark, text.flow_start, invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_special_characters_round_trip_through_sql_literals(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.master}",
        "100%_",
        "line\nbreak",
        "\U0001f600",
        "",
    ]
    assert spark.range(1).select(string_array(values)).first()[0] == values
