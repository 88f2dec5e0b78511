"""Test column expressions against fixed cases and pure-Python references. All names are fictional."""

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ballotlink.functions import keys, labels, text, urls, values
from tests.support import make_df

TRANSLITERATION_TABLE = str.maketrans(text.STROKED_LETTERS | text.LIGATURES)
TEXT_LIST_STRATEGY = st.lists(
    st.text("aAsSzZlLnNdDeoçÇãßÆøǿ -'\t\xa0\u0301йệ😀", max_size=12), min_size=30
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate_column_function(spark, column_fn, inputs, data_type="string"):
    df = make_df(spark, f"value {data_type}", *inputs).select(column_fn(col("value")))
    return [value for (value,) in df.collect()]


def assert_function_outputs(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, cases, data_type)))
        == cases
    )


def plainly_folded(value):
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    ).translate(TRANSLITERATION_TABLE)


def test_fold_accents_matches_unicode_decomposition_for_european_scripts(spark):
    letters = "".join(map(chr, [*range(0x20, 0x530), *range(0x1E00, 0x2000)]))
    assert evaluate_column_function(spark, text.fold_accents, [letters]) == [
        plainly_folded(letters)
    ]


def test_decomposes_hangul_syllables(spark):
    syllables = "".join(map(chr, range(0xAC00, 0xD7A4)))
    texts = [syllables, "É 한글😀", unicodedata.normalize("NFD", "한글")]
    assert evaluate_column_function(spark, text.fold_accents, texts) == list(
        map(plainly_folded, texts)
    )
    assert [
        len(key) for key in evaluate_column_function(spark, keys.match_key, ["한글"])
    ] == [6]


def test_match_key(spark):
    cases = {
        "Luíz Souza": "luioua",
        "LUIS SOUSA": "luioua",
        "Anna Mello": "anamelo",
        "Raul Lima": "raullima",
        "Elsla": "ela",
        "lllll": "lll",
        "D'Ávila": "d'avila",
        "Straße\xa0Ærø": "traeaero",
        "Federal District": "federalditrict",
        "SZ": "",
        None: None,
    }
    assert_function_outputs(spark, keys.match_key, cases)


@HYPOTHESIS_SETTINGS
@given(TEXT_LIST_STRATEGY)
def test_match_key_matches_python_reference(spark, texts):
    def reference_match_key(value):
        folded = plainly_folded(value.lower()).replace("s", "").replace("z", "")
        return "".join(folded.replace("ll", "l").replace("nn", "n").split())

    assert evaluate_column_function(spark, keys.match_key, texts) == list(
        map(reference_match_key, texts)
    )


def test_aliases_match_full_keys_literally(spark):
    aliases = {"Federal District": "Distrito Federal", "A.B": "$1 \\"}
    cases = {
        "FEDERAL  DISTRICT": "ditritofederal",
        "Old Federal District": "oldfederalditrict",
        "a.b": "$1\\",
        "axb": "axb",
        None: None,
    }
    assert_function_outputs(
        spark, lambda state: keys.match_key_with_aliases(state, aliases), cases
    )


def test_fingerprint_distinguishes_rows_with_colliding_composite_keys(spark):
    df = make_df(
        spark, "a string, b string", ("x_y", None), ("x", "y_NA"), ("x_y", "NA")
    )
    assert df.select(keys.composite_key("a", "b")).distinct().collect() == [("x_y_NA",)]
    assert df.select(keys.fingerprint("a", "b")).distinct().count() == 3


def test_title_case_capitalizes_after_hyphens_and_any_whitespace(spark):
    cases = {
        "VICE-PRESIDENTE": "Vice-Presidente",
        "a\tb\xa0c  d - e": "A\tB\xa0C  D - E",
        "D'ÁGUA 1º": "D'água 1º",
        "": "",
    }
    assert_function_outputs(spark, text.title_case, cases)


def test_text_functions_handle_unicode_whitespace(spark):
    assert_function_outputs(
        spark,
        text.trim_white_space,
        {"\t\xa0a b\u3000\n": "a b", "space": "space", " ": ""},
    )
    assert_function_outputs(
        spark, text.is_blank, {"": True, " \xa0\n": True, " a\n": False, None: None}
    )
    assert_function_outputs(
        spark, text.words, {" a,\xa0b\t\tc ": ["a,", "b", "c"], " ": [], None: None}
    )


def test_trigrams_count_code_points(spark):
    assert_function_outputs(
        spark, text.trigrams, {"aaaa": ["aaa"], "😀a😀b": ["😀a😀", "a😀b"], "ab": []}
    )


def test_replacements_apply_in_order(spark):
    rules = [("a.", "b"), ("bb", "c")]
    assert_function_outputs(
        spark,
        lambda value: text.replace_chain(value, rules),
        {"a.b": "c", "axb": "axb"},
    )
    assert_function_outputs(
        spark, lambda value: text.replace_chain(value, rules, regex=True), {"axb": "c"}
    )


def test_normalize_place(spark):
    cases = {
        "JURANDAÍ DO SUL\xa0": "Jurandai do Sul",
        "rio de tauvá": "Rio de Tauva",
        "DISTRITO FEDERAL": "Federal District",
        "todo o\nBRASIL\n.": "Brasil",
        "TAMBURI-VELIM": "Tamburi-Velim",
        None: None,
    }
    assert_function_outputs(spark, labels.normalize_place, cases)


def test_normalize_office(spark):
    cases = {
        "DEPUTADO FEDERAL": "Deputado",
        "deputado distrital ": "Deputado do estado",
        "Deputado do estado": "Deputado do estado",
        "GOVERNADOR": "Governador do estado",
        "VICE-GOVERNADOR": "Vice-Governador",
        "DEPUTADO  FEDERAL": "Deputado  Federal",
        None: None,
    }
    assert_function_outputs(spark, labels.normalize_office, cases)


@pytest.mark.parametrize("normalize", [labels.normalize_place, labels.normalize_office])
@HYPOTHESIS_SETTINGS
@given(texts=TEXT_LIST_STRATEGY)
def test_normalization_is_idempotent(spark, normalize, texts):
    normalized = evaluate_column_function(spark, normalize, texts)
    assert evaluate_column_function(spark, normalize, normalized) == normalized


def test_state_code(spark):
    cases = {
        "country:xz/fed:sb": "sb",
        "a-ed:b/ed:c": "b/ed:c",
        "ed:": "",
        "country:xz": None,
    }
    assert_function_outputs(spark, labels.state_code, cases | {None: None})


def test_page_key(spark):
    cases = {
        " HTTPS://www.Rede.example/Ana//?ref=x#top": "rede.example/ana",
        "m.rede.example/p?xid=1&id=2&id=3": "rede.example/p?id=2",
        "www.m.rede.example/p#?id=2": "m.rede.example/p",
        "rede.example/p?id=a b": "rede.example/p?id=a b",
        "https://rede.example/": None,
        "rede/a.b": None,
        "rede.example/a b": None,
        None: None,
    }
    assert_function_outputs(spark, urls.page_key, cases)


def test_placeholders_are_trimmed_only_when_classifying_urls(spark):
    assert_function_outputs(
        spark,
        urls.is_placeholder,
        {"ne": True, "NE": True, None: True, "ne ": False, "": False},
    )
    cases = {
        "ne ": "placeholder",
        None: "placeholder",
        "": "junk",
        "a.example/b": "page",
    }
    assert_function_outputs(
        spark, lambda url: urls.classify_url(url, urls.page_key(url)), cases
    )


def test_predicates_return_false_for_null_but_if_else_propagates_null(spark):
    assert_function_outputs(
        spark,
        lambda v: values.matches(v, "b+"),
        {"abc": True, "ABC": False, None: False},
    )
    assert_function_outputs(
        spark,
        lambda v: values.is_one_of(v, ["a"]),
        {"a": True, "b": False, None: False},
    )
    assert_function_outputs(
        spark, lambda v: values.if_else(v == "a", 1, 0), {"a": 1, "b": 0, None: None}
    )


def test_last_matching_override_takes_precedence(spark):
    rules = {"A": "first", "B": "second"}
    cases = {"A": "first", "AB": "second", "C": "C", None: None}
    assert_function_outputs(
        spark, lambda value: values.override_by_pattern(value, value, rules), cases
    )


def test_formats_whole_numbers_without_decimals_or_exponent(spark):
    cases = {
        1.0: "1",
        -0.0: "0",
        -12.0: "-12",
        1e20: "1" + "0" * 20,
        1.5: None,
        float("inf"): None,
    }
    assert_function_outputs(
        spark, values.whole_number_text, cases | {None: None}, "double"
    )
