import csv
import io
import json
import unicodedata
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate_column_function
from zonelake.functions import cells, csv_text, json_text, paths, text, times
from zonelake.vocabulary import MAX_TERMS, Term, Vocabulary, find_matching_terms

fast_hypothesis_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def assert_column_results(
    spark, function, cases: dict, input_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, list(cases), input_type),
            )
        )
        == cases
    )


def test_normalize_text_strips_then_lowercases_then_applies_nfkc(spark):
    cases = {
        "\t\u00a0Spain\u3000\n": "spain",
        "Ｆｕｌｌ ﬁt": "full fit",
        "Brand™": "brandTM",
        "e\u0301": "é",
        "   ": "",
        None: None,
    }
    assert_column_results(spark, text.normalize_text, cases)


@fast_hypothesis_settings
@given(
    st.lists(
        st.text(st.characters(min_codepoint=32, max_codepoint=0x17FF)), min_size=20
    )
)
def test_normalize_text_matches_python(spark, values):
    expected = [
        unicodedata.normalize("NFKC", value.strip().lower()) for value in values
    ]
    assert evaluate_column_function(spark, text.normalize_text, values) == expected


def test_percent_decode_decodes_once_and_preserves_invalid_input(spark):
    cases = {
        "panic%20disorder": "panic disorder",
        "eating%2520disorder": "eating%20disorder",
        "sleep+mood": "sleep+mood",
        "caf%C3%A9": "café",
        "100% a%20b": "100% a%20b",
        "bad%ff": "bad%ff",
    }
    assert_column_results(spark, text.percent_decode, cases)


def test_split_names_trims_and_deduplicates(spark):
    assert_column_results(
        spark, text.split_names, {" A B , C,,A B ": ["A B", "C"], "": [], None: []}
    )


def test_capitalize_words_splits_on_spaces_only(spark):
    assert_column_results(
        spark,
        text.capitalize_words,
        {"self-harm in  o'NEIL": "Self-harm In  O'neil", "": ""},
    )


def test_parse_number_accepts_only_finite_numeric_literals(spark):
    valid_cases = {
        "1.5": 1.5,
        " -.5\u00a0": -0.5,
        "+3.": 3.0,
        "1E2": 100.0,
        "１２": 12.0,
    }
    invalid_inputs = [
        "1,5",
        "12%",
        "4d",
        "4f",
        "inf",
        "NaN",
        "1e999",
        "0x10",
        "1 2",
        ".",
        "",
        None,
    ]
    assert_column_results(
        spark, cells.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_integer_conversion_rejects_non_integers_and_overflow(spark):
    assert_column_results(
        spark,
        cells.whole_number,
        {2019.0: 2019, 2019.5: None, 3e9: None, None: None},
        "double",
    )
    assert_column_results(
        spark,
        cells.parse_integer,
        {" 2024 ": 2024, "2024.0": None, "99999999999": None},
    )


def test_clamp_percentage_preserves_null(spark):
    assert_column_results(
        spark,
        cells.clamp_percentage,
        {130.0: 100.0, -4.0: 0.0, 7.5: 7.5, None: None},
        "double",
    )


def test_parse_date_tries_month_first_then_day_first_then_iso(spark):
    valid_cases = {
        "3/4/2020": date(2020, 3, 4),
        "13/02/2020": date(2020, 2, 13),
        "2020-5-06": date(2020, 5, 6),
    }
    invalid_inputs = [
        "2/30/2020",
        "3/4/20",
        "2020-05-06 10:00",
        "2020",
        "1/1/0000",
        "3/4/2020\n",
        None,
    ]
    assert_column_results(
        spark, cells.parse_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_first_four_digits_extracts_period_year(spark):
    assert_column_results(
        spark,
        cells.first_four_digits,
        {"dec 9, 2020 - jan 4, 2021": 2020, "week 3": None},
    )


def test_time_conversions_ignore_session_time_zone(spark):
    # This local time does not exist in the session time zone because it falls in a DST gap.
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 5, 250_000)
    epoch_seconds = 1_741_487_405.25
    assert_column_results(
        spark, times.time_to_stamp, {dst_gap_time: "20250309_023005"}, "timestamp_ntz"
    )
    assert_column_results(
        spark, times.time_to_epoch, {dst_gap_time: epoch_seconds}, "timestamp_ntz"
    )
    assert_column_results(
        spark, times.epoch_to_time, {epoch_seconds: dst_gap_time, 1e300: None}, "double"
    )
    assert_column_results(
        spark, times.epoch_to_hour, {epoch_seconds: datetime(2025, 3, 9, 2)}, "double"
    )
    assert_column_results(
        spark,
        times.epoch_to_date,
        {epoch_seconds: date(2025, 3, 9), -0.5: date(1969, 12, 31)},
        "double",
    )


def test_extracts_fields_from_paths(spark):
    assert_column_results(
        spark,
        paths.subject_of,
        {"sub-9/x_sub-A1_sub-2.edf": "A1", "x_sub-_sub-2": "", "x": ""},
    )
    assert_column_results(
        spark,
        paths.first_stamp,
        {"a_20250101_120000_20260101_000000": "20250101_120000"},
    )
    assert_column_results(
        spark,
        paths.ancestors,
        {"data/eeg/d/x": ["data/", "data/eeg/", "data/eeg/d/"], "x": []},
    )
    keyword_cases = {
        "d/semantic_scholar_self_harm%21_20250101_120000.json": "self_harm!",
        "d/semantic_scholar_ocd.json": "",
    }
    assert_column_results(spark, paths.search_keyword, keyword_cases)


def test_json_must_be_exactly_one_value(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": 1} x',
        "{}{}",
        '{"a": 1}, {"b": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        "[1,]",
        "",
        None,
    ]
    valid = [' {"a": 1}\n', '{"a": 1, "a": 2}', "[]", "4"]
    assert_column_results(
        spark,
        json_text.is_json,
        dict.fromkeys(malformed, False) | dict.fromkeys(valid, True),
    )

    def is_object(column):
        return json_text.parse_object(column, {"a": "string"}).isNotNull()

    non_objects = [*malformed, "[{}]", "4", "null", '"{}"']
    assert_column_results(
        spark,
        is_object,
        dict.fromkeys(non_objects, False) | dict.fromkeys(valid[:2], True),
    )


def test_extract_object_array_nulls_only_values_with_mismatched_types(spark):
    def extract_structs(column):
        return json_text.extract_object_array(
            column, "x.y", {"n": "struct<a: array<string>, b: string>"}
        )["n"]

    items = [
        {"n": {"a": {"k": [1]}, "b": 5}},
        7,
        [{}],
        None,
        {"n": "text"},
        {"n": {"a": ["z"]}},
    ]
    expected = [{"a": None, "b": "5"}, None, None, None, None, {"a": ["z"], "b": None}]
    invalid_inputs = [
        '{"x": {"y": {}}}',
        '{"x": []}',
        '[{"x": {"y": []}}]',
        '{"x": {"y": []}} !',
    ]
    assert_column_results(
        spark,
        extract_structs,
        {json.dumps({"x": {"y": items}}): expected} | dict.fromkeys(invalid_inputs),
    )


def test_flatten_text_joins_strings_in_document_order(spark):
    cases = {
        '["One", {"z": "Two", "#text": "Three"}, 4, null, true]': "One Two Three",
        r'{"a\":" : "say \"hi\": é\\", "b": ["", "x"]}': 'say "hi": é\\  x',
        "[null, 4]": "",
        "[Withdrawn] text": "[Withdrawn] text",
        '["a"] and more': '["a"] and more',
        '"quoted"': '"quoted"',
        None: None,
    }
    assert_column_results(spark, json_text.flatten_text, cases)


def test_flatten_text_handles_long_and_deeply_nested_documents(spark):
    long_json = json.dumps(["a\n" * 200_000])
    nested_json = "[" * 500 + '"core"' + "]" * 500
    assert evaluate_column_function(
        spark, json_text.flatten_text, [long_json, nested_json]
    ) == ["a\n" * 200_000, "core"]


def test_long_json_strings_are_not_truncated(spark):
    def get_parsed_lengths(column):
        nested = F.concat(F.lit('{"list": ['), column, F.lit("]}"))
        parsed_strings = [
            json_text.parse_object(column, {"a": "string"})["a"],
            json_text.parse_objects(column, {"a": "string"})[0]["a"],
            json_text.extract_object_array(nested, "list", {"a": "string"})[0]["a"],
            json_text.flatten_text(column),
        ]
        return F.array(*map(F.length, parsed_strings))

    assert evaluate_column_function(
        spark, get_parsed_lengths, [json.dumps({"a": "x" * 21_000_000})]
    ) == [[21_000_000] * 4]


@fast_hypothesis_settings
@given(st.lists(st.lists(st.text('a ,"\n\ré'), min_size=2, max_size=4), min_size=5))
def test_csv_written_by_python_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)

    def parse_records(column):
        return F.transform(csv_text.split_records(column), csv_text.split_cells)

    assert evaluate_column_function(spark, parse_records, [buffer.getvalue()]) == [
        records
    ]


def test_parse_csv_reports_failure_reason(spark):
    # Synthetic files, including deliberately malformed ones.
    cases = {
        b"\xef\xbb\xbfa,b\r\n\r\n1\n": None,
        b'a,b\n5" disk,"x""y"': None,
        b"a,b\n\xff": "not UTF-8",
        b"\n\r\n": "no header",
        b'a,b\n1,"open\n2,3': "a quote is left open",
        b'a,b\n1,"x""\n': "a quote is left open",
        b"a,b\n1,2,": "a record has more fields than the header",
    }
    assert_column_results(
        spark, lambda column: csv_text.parse_csv(column)["problem"], cases, "binary"
    )


def test_parse_csv_reads_all_records_of_large_file(spark):
    payload = b"a,b\n" + b'1,"x""y"\r\n' * 100_000

    def count_records(column):
        return F.size(csv_text.parse_csv(column)["records"])

    assert evaluate_column_function(spark, count_records, [payload], "binary") == [
        100_000
    ]


def test_mentions_match_substrings_and_are_deduplicated(spark, vocabulary):
    cases = {
        "ptsd and anxiety": ["anxiety"],
        "agoraphobia addiction": ["anxiety", "substance abuse"],
    }
    assert_column_results(
        spark, vocabulary.for_posts().mentioned_in, cases | {"parkinson": []}
    )
    matches = [{"disorder": "anxiety", "matched_terms": ["anxiety", "ptsd"]}]
    assert_column_results(
        spark, vocabulary.matches_in, {"ptsd and anxiety": matches, "": []}
    )
    assert_column_results(
        spark,
        lambda column: find_matching_terms(column, ["z", "a"]),
        {"a z": ["z", "a"], "b": []},
    )


def test_tagging_selects_best_ranked_whole_word(spark, vocabulary):
    cases = {"anxiety and depression": "depression", "parkinson's gait": "parkinson"}
    unmatched_inputs = ["parkinsons", "éanxiety", "ptsd_2", "addiction", None]
    assert_column_results(
        spark, vocabulary.best_ranked_word, cases | dict.fromkeys(unmatched_inputs)
    )


def test_terms_are_matched_literally(spark):
    vocabulary = Vocabulary((Term("c++ 'o\\", 'odd "name"', tag_rank=1),))
    assert_column_results(
        spark, vocabulary.best_ranked_word, {"a c++ 'o\\ b": "c++ 'o\\", "ccc": None}
    )
    assert_column_results(
        spark, vocabulary.mentioned_in, {"a c++ 'o\\ b": ['odd "name"']}
    )


def test_empty_vocabulary_returns_no_matches(spark):
    assert_column_results(spark, Vocabulary(()).mentioned_in, {"anxiety": []})
    assert_column_results(spark, Vocabulary(()).best_ranked_word, {"anxiety": None})


def test_oversized_vocabulary_raises_value_error(spark):
    terms_df = spark.range(MAX_TERMS + 1).selectExpr(
        "string(id) AS term", "'x' AS canonical", "true AS in_stream", "1 AS tag_rank"
    )
    with pytest.raises(ValueError, match="at most"):
        Vocabulary.from_table(terms_df)
