"""Table-driven cases for the value rules, including the legacy rules kept for comparison."""

import pytest
from pyspark.sql import functions as F

from starfold.functions import rules as R

CASES = [
    (R.uuid_shape, "zzzzzzzz-0000-0000-0000-000000000000", "zzzzzzzz-0000-0000-0000-000000000000"),
    (R.uuid_shape, "ABCDEF01-0000-0000-0000-000000000000", "abcdef01-0000-0000-0000-000000000000"),
    (R.uuid_shape, "abcdef01-0000-0000-0000-000000000000\n", None),
    (R.valid_email, "a@b", "a@b"),
    (R.valid_email, "a.example.com", None),
    (R.valid_country_code, "G1", "G1"),
    (R.valid_country_code, "GGB", None),
    (R.valid_country_code, "gb", None),
    (R.strip_digits, "An4na2", "Anna"),
    (lambda c: R.trim_chars(c, "?"), "??4111111111111111", "4111111111111111"),
    (lambda c: R.allow_list(R.strip_prefix(c, "ee"), R.CONTINENTS), "eeAmerica", "America"),
    (lambda c: R.allow_list(R.strip_prefix(c, "ee"), R.CONTINENTS), "eeEurope", "Europe"),
    (R.normalize_phone, "+44 20 7946-0000", "02079460000"),
    (R.normalize_phone, "(202) 555.0100", "2025550100"),
    (R.normalize_phone, "555-0100x12", None),
    (lambda c: R.to_number(R.correct_values(c, R.STORE_NUMBER_CORRECTIONS), "smallint"), "3n9", 39),
    (lambda c: R.to_number(R.correct_values(c, R.STORE_NUMBER_CORRECTIONS), "smallint"), "30e", 30),
    (lambda c: R.to_number(R.correct_values(c, R.STORE_NUMBER_CORRECTIONS), "smallint"), "30f", None),
    (lambda c: R.to_number(R.correct_values(c, R.STORE_NUMBER_CORRECTIONS), "smallint"), "N/A", None),
    (lambda c: R.to_number(c, "double"), "NaN", None),
    (lambda c: R.parse_price(c).cast("string"), "£9.99", "9.99"),
    (lambda c: R.parse_price(c).cast("string"), "£1,299.00", None),
    (lambda c: R.parse_price(c).cast("string"), "£2.675", "2.68"),
    (R.weight_kg, "1.6kg", 1.6),
    (R.weight_kg, "500ml", 0.5),
    (R.weight_kg, "8 x 100g", 0.8),
    (R.weight_kg, "77g .", 0.077),
    (R.weight_kg, "3", 3.0),
    (R.weight_kg, "16oz", None),
    (R.weight_kg, "1.5g", 0.0015),
    (R.weight_kg, "2 x 1kg", 2.0),
    (R.weight_kg, "large", None),
    (R.weight_kg_reference, "1.5g", 0.005),
    (R.weight_kg_reference, "2 x 1kg", 0.002),
    (R.weight_kg_reference, "large", 0.001),
    (R.weight_kg_reference, "16oz", None),
    (R.weight_kg_reference, "12.80kg", 12.8),
    (lambda c: R.weight_class(c.cast("double")), "1.999", "Light"),
    (lambda c: R.weight_class(c.cast("double")), "2", "Mid_Sized"),
    (lambda c: R.weight_class(c.cast("double")), "40", "Heavy"),
    (lambda c: R.weight_class(c.cast("double")), "140", "Truck_Required"),
    (lambda c: R.weight_class(c.cast("double")), None, None),
    (lambda c: R.availability_flag(F.replace(c, F.lit("avaliable"), F.lit("available"))), "Still_avaliable", True),
    (lambda c: R.availability_flag(F.replace(c, F.lit("avaliable"), F.lit("available"))), "Removed", False),
    (lambda c: R.availability_flag(F.replace(c, F.lit("avaliable"), F.lit("available"))), None, False),
    (lambda c: R.parse_date(c).cast("string"), "2005/03/07", "2005-03-07"),
    (lambda c: R.parse_date(c).cast("string"), "2005 March 07", "2005-03-07"),
    (lambda c: R.parse_date(c).cast("string"), "March 2005 07", "2005-03-07"),
    (lambda c: R.parse_date(c).cast("string"), "2005 Mar 07", "2005-03-07"),
    (lambda c: R.parse_date(c).cast("string"), "2005-02-30", None),
    (lambda c: R.parse_date_strict(c).cast("string"), "2005-03-07", "2005-03-07"),
    (lambda c: R.parse_date_strict(c).cast("string"), "2005 March 07", None),
    (R.expiry_text, "09/26", "01-09-2026"),
    (R.expiry_text, "13/26", None),
    (R.time_of_day, "2:3:4", "02:03:04"),
    (R.time_of_day, "25:00:00", None),
    (R.time_of_day, "23:59:59", "23:59:59"),
    (R.time_of_day, "12:60:00", None),
    (R.digits_as_number_text, "09", "9"),
    (R.digits_as_number_text, "000", "0"),
    (R.digits_as_number_text, "1O", None),
    (R.phone_as_integer, "02079460000", 2079460000),
    (R.phone_as_integer, "+12025550121", None),
    (R.phone_as_integer, "99999999999999999999", None),
    (R.sales_channel, "Web Portal", "Web"),
    (R.sales_channel, None, "Offline"),
]


@pytest.mark.parametrize("rule,value,expected", CASES, ids=[f"{i}-{c[1]!r}" for i, c in enumerate(CASES)])
def test_rule(spark, rule, value, expected):
    got = spark.createDataFrame([(value,)], "v string").select(rule(F.col("v")).alias("out")).first().out
    if isinstance(expected, float):
        assert got == pytest.approx(expected, rel=1e-12)
    else:
        assert got == expected


def test_rules_pass_null_through(spark):
    df = spark.createDataFrame([(None,)], "v string")
    for rule in (R.uuid_shape, R.valid_email, R.valid_country_code, R.strip_digits, R.normalize_phone,
                 R.weight_kg, R.weight_kg_reference, R.parse_date, R.expiry_text, R.time_of_day, R.parse_price):
        assert df.select(rule(F.col("v")).alias("o")).first().o is None


def test_weights_keep_all_their_digits(spark):
    texts = ["0.1234567kg", "123456789012345678g", "8 x 100g", "2 x 0.0000005kg"]
    got = spark.createDataFrame([(t,) for t in texts], "w string").select(R.weight_kg("w").alias("kg")).collect()
    assert [r.kg for r in got] == pytest.approx([0.1234567, 123456789012345.678, 0.8, 0.000001], rel=1e-12)
