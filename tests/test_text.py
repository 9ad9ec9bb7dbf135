import re
from random import Random

import pytest
from pyspark.sql.functions import lower

from siftmill.functions import text
from siftmill.functions.sequences import feature_array, feature_columns, pad_sequence
from siftmill.functions.text import TextCleaner
from siftmill.session import create_local_df

STOP_WORDS = ["this", "with", "the", "isn't", "back\\slash", "Upper"]

# Synthetic posts as (raw text, cleaned text, cleaned text with short words kept).
CLEANING_CASES = [
    (
        "@user Loving #Summer!!! &amp; beaches",
        "loving summer beaches",
        "loving summer beaches",
    ),
    (
        "well-known e-mail: bob@example.com",
        "wellknown email bobcom",
        "wellknown email bobcom",
    ),
    ("Café naïve 😀 résumé", "nave rsum", "caf nave rsum"),
    ("@josély hello", "hello", "hello"),
    (
        "2020 (great) $100 http://t.co/x",
        "2020 (great) $100 http//tco/x",
        "2020 (great) $100 http//tco/x",
    ),
    ("THIS tea with lemon", "lemon", "tea lemon"),
    ("rock&amp;roll &AMP; &lt;3", "rockroll &amp &lt3", "rockroll &amp &lt3"),
    ("&amp@someone;joined", "joined", "joined"),
    ("isn't back\\slash Upper", "upper", "upper"),
    (
        "non\u00a0breaking\x1cunit\x00sep",
        "nonbreaking unit\x00sep",
        "nonbreaking unit\x00sep",
    ),
    ("@user ?!", "", ""),
    (None, None, None),
]


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


def generate_random_texts(fragments, count):
    rng = Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def test_cleaning(spark):
    raw, cleaned, with_short_words = map(list, zip(*CLEANING_CASES))
    assert apply_column_function(spark, TextCleaner(STOP_WORDS).text, raw) == cleaned
    assert (
        apply_column_function(spark, TextCleaner(STOP_WORDS, min_length=1).text, raw)
        == with_short_words
    )
    assert (
        apply_column_function(spark, TextCleaner(STOP_WORDS).text, cleaned) == cleaned
    )


def test_cleaner_matches_steps_applied_sequentially(spark):
    def apply_cleaning_steps(column):
        stripped = text.strip_non_ascii(
            text.strip_punctuation(
                text.strip_ampersand_entity(text.strip_mentions(column))
            )
        )
        return text.remove_stop_words(
            text.drop_short_words(text.split_words(lower(stripped))), STOP_WORDS
        )

    texts = generate_random_texts(
        [
            "@",
            "&amp",
            ";",
            "This",
            "ab",
            "é",
            " ",
            "\n",
            "\u2003",
            "-",
            "_",
            "İ",
            "7",
            "(",
        ],
        2000,
    )
    assert apply_column_function(
        spark, TextCleaner(STOP_WORDS).words, texts
    ) == apply_column_function(spark, apply_cleaning_steps, texts)


def test_letters_only_strips_non_letters_before_length_and_stop_word_filters(spark):
    cleaner = TextCleaner(STOP_WORDS, letters_only=True)
    assert apply_column_function(
        spark, cleaner.text, ["(this) 2020 ab1c r2d2unit can't"]
    ) == ["rdunit cant"]


def test_no_stop_words(spark):
    assert apply_column_function(spark, TextCleaner().words, ["This stays"]) == [
        ["this", "stays"]
    ]


def test_split_words_splits_on_unicode_whitespace(spark):
    texts = ["", " \t", "a\u00a0b\x85c\u2028d\x1fe", "zero\u200bwidth"]
    assert apply_column_function(spark, text.split_words, texts) == [
        value.split() for value in texts
    ]


def test_tokenize_matches_python_reference(spark):
    def tokenize_in_python(value):
        for token in re.sub(r'[()\[\]{}<>"$%&*]', r" \g<0> ", value).split():
            suffixes = [
                s
                for s in ("n't", "'ll", "'re", "'ve", "'s", "'m", "'d", "'")
                if token[1:].endswith(s)
            ]
            yield from (
                [token.removesuffix(suffixes[0]), suffixes[0]] if suffixes else [token]
            )

    texts = generate_random_texts(
        ["do", "n't", "'", "'s", "ll", "n", "t", " ", "(", "]", '"', "&", "ve", "\\"],
        5000,
    )
    assert apply_column_function(spark, text.tokenize, texts) == [
        list(tokenize_in_python(value)) for value in texts
    ]


def test_split_at_marks_keeps_apostrophes_and_control_characters(spark):
    assert apply_column_function(
        spark, text.split_at_marks, ["it's a_b/c\\d [e]~\x7f`"]
    ) == [["it's", "a", "b", "c", "d", "e", "\x7f"]]


def test_word_pairs(spark):
    token_lists = [["a", "b", "c"], ["a"], [], None]
    assert apply_column_function(
        spark, text.word_pairs, token_lists, "array<string>"
    ) == [["a b", "b c"], [], [], None]


@pytest.mark.parametrize(
    ("ids", "padded"),
    [([5, 6], [5, 6, 0, 0]), ([1, 2, 3, 4, 5], [1, 2, 3, 4]), ([], [0] * 4)],
)
def test_pad_sequence(spark, ids, padded):
    assert apply_column_function(
        spark, lambda column: pad_sequence(column, 4), [ids], "array<int>"
    ) == [padded]


def test_feature_columns_round_trip_through_array(spark):
    df = create_local_df(spark, [(1, None)], "`odd.name` int, `tick``mark` double")
    array_df = df.select(feature_array(df.columns).alias("features"))
    assert (
        array_df.select(*feature_columns("features", df.columns)).first().asDict()
        == df.first().asDict()
    )
