import pytest
from grantmill.functions.numbers import as_count, matches_none, patent_number
from grantmill.functions.text import non_empty, normalize_name, words
from grantmill.operators.rows import create_local_df


@pytest.fixture
def check(spark):
    """Assert that an expression over column ``value`` maps each input to its expected output."""

    def assert_expression(expression, expected, value_type="string"):
        df = create_local_df(
            spark, [(value,) for value in expected], f"value {value_type}"
        )
        assert dict(df.select("value", expression).collect()) == expected

    return assert_expression


def test_normalize_patent_number_strips_float_suffix(check):
    check(
        patent_number("value"),
        {"10000000.0": "10000000", "12.": "12", "012.000": "012"},
    )


def test_normalize_patent_number_casts_numeric_columns_to_string(check):
    check(patent_number("value"), {10000000.0: "10000000", None: None}, "double")
    check(patent_number("value"), {4100301: "4100301"}, "long")


def test_normalize_patent_number_preserves_other_formats(check):
    values = [
        "RE31700",
        "0123",
        "12D",
        "12.5",
        "12.0 ",
        "12.0\n",
        "D1.0",
        ".0",
        "१.0",
        "",
        None,
    ]
    check(patent_number("value"), {value: value for value in values})


def test_excluded_letters_match_anywhere_and_are_case_sensitive(check):
    accepted = dict.fromkeys(["4000001", "RE31700", "X12", "d1", ""], True)
    rejected = dict.fromkeys(["D500", "PP9", "H1", "T9", "40H0", None], False)
    check(matches_none("value"), accepted | rejected)


def test_excluded_patterns_can_be_regular_expressions(check):
    check(
        matches_none("value", ["^RE", "X"]),
        {"RE1": False, "1RE": True, "1X": False, "D1": True},
    )
    check(matches_none("value", []), {"D1": True, None: False})


def test_as_count_returns_non_null_integers(check):
    check(as_count("value").cast("string"), {3.0: "3", None: "0"}, "double")


def test_as_count_maps_nan_to_zero(spark):
    assert (
        spark.sql("SELECT double('NaN') AS value").select(as_count("value")).first()[0]
        == 0
    )


def test_non_empty_accepts_whitespace(check):
    check(non_empty("value"), {"a": True, " ": True, "": False, None: False})


def test_words_tokenizes_and_lowercases_text(check):
    check(
        words("value"), {'A 3/4" bore,\tÉté': ["a", "3", "4", "bore", "été"], None: []}
    )


def test_normalize_name(check):
    check(
        normalize_name("value"),
        {" O'Neil, Jr. ": "oneiljr", "SØR": "sør", " .": None, None: None},
    )
