"""Column functions on hand-made values, including malformed ones."""

from decimal import Decimal

from tally.functions import (
    currency_text, digest, jvm_trim, norm_name, parse_account_number, parse_currency_text,
    parse_request_amount, phrase_key, tokens,
)


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_request_amounts(spark):
    values = ["1234.125", "-7.5", "$5", "1,200.00", "NaN", "Infinity", "9e9", "  12.345 ", "", None,
              "99999999999999999999.99", "9999999999999999.99", "1.005", "1.015"]
    assert _one(spark, values, parse_request_amount) == [
        Decimal("1234.12"), Decimal("7.50"), None, None, None, None, Decimal("9000000000.00"), Decimal("12.34"),
        None, None, None, Decimal("9999999999999999.99"), Decimal("1.00"), Decimal("1.02")]


def test_account_numbers(spark):
    values = ["100-002", " 100578", "acct1234", "12 34", None, "-", "99999999999999999999"]
    assert _one(spark, values, parse_account_number) == [100002, 100578, None, None, None, None, None]


def test_currency_text_round_trip(spark):
    values = ["$1,234.50", "12", "1.234,50 €", "", None, "$$5", "1.555", " $0.99 ", "$1,234,567.00"]
    parsed = _one(spark, values, parse_currency_text)
    assert parsed == [Decimal("1234.50"), Decimal("12.00"), None, None, None, None, None, Decimal("0.99"),
                      Decimal("1234567.00")]
    df = spark.createDataFrame([(Decimal("1234.5"),), (Decimal("-5"),), (Decimal("0"),), (None,)], "v decimal(18,2)")
    assert [r[0] for r in df.select(currency_text("v")).collect()] == ["$1,234.50", "-$5.00", "$0.00", None]


def test_trim_and_names(spark):
    # Padding includes a tab and a newline, which Spark's own trim keeps; "pw" is a made-up secret.
    values = ["\t Ann \n", "BOB", None, "   "]
    assert _one(spark, values, jvm_trim) == ["Ann", "BOB", None, ""]
    assert _one(spark, values, norm_name) == ["ann", "bob", None, ""]
    assert _one(spark, ["pw"], lambda c: digest(c)) == [
        "30c952fab122c3f9759f02a6d95c3758b246b4fee239957b2d4fee46e26170c4"]


def test_tokens_and_phrases(spark):
    values = ["Red fox, red FOX.", "über-die Brücke 12x", "", None, "!!!"]
    assert _one(spark, values, tokens) == [["red", "fox", "red", "fox"], ["über", "die", "brücke", "12x"], [], None, []]
    assert _one(spark, values, phrase_key) == ["red fox red fox", "über die brücke 12x", "", None, ""]


def test_request_amounts_match_decimal_rounding(spark):
    from decimal import ROUND_HALF_EVEN

    from hypothesis import given, settings
    from hypothesis import strategies as st

    def expected(text):
        value = abs(Decimal(text.strip())).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        return value if value < Decimal(10) ** 16 else None

    # At most 17 effective decimals: the parse goes through DECIMAL(38,18), which is
    # exact up to 18 decimals.
    numbers = st.builds(
        lambda sign, whole, frac, exp: f"{sign}{whole}{('.' + frac) if frac is not None else ''}{exp}",
        st.sampled_from(["", "-", "+", " "]), st.text(alphabet="0123456789", min_size=1, max_size=20),
        st.one_of(st.none(), st.text(alphabet="0123456789", max_size=15)),
        st.sampled_from(["", "e2", "E-1", "e+1", "e0", "E-2"]))
    edge = ["0.015", "0.005", "0.025", "9999999999999999.994", "9999999999999999.995", "0e999", "5e-3", ".005",
            "25E-3", "1e16", "99999999999999999999"]

    # Few examples with many values each: every example is one Spark job.
    @settings(max_examples=4, deadline=None)
    @given(st.lists(numbers, min_size=100, max_size=300))
    def check(values):
        values = values + edge
        got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string")
               .select(parse_request_amount("v")).collect()]
        assert got == [expected(v) for v in values]

    check()


def test_tokens_are_cut_before_lower_casing(spark):
    assert _one(spark, ["İstanbul, ISTANBUL", "...", "", None], tokens) == [["i̇stanbul", "istanbul"], [], [], None]


def test_long_fractions_round_once(spark):
    values = ["0.0149999999999999999999", "0.0150000000000000000001", "0.02500000000000000000000", "0.0250000000000000000001"]
    assert _one(spark, values, parse_request_amount) == [Decimal("0.01"), Decimal("0.02"), Decimal("0.02"), Decimal("0.03")]
