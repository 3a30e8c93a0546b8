import pytest

from cartwheel.plans import words
from tests.oracle import assert_same

CASES = [
    (words.comment_tokens_job, words.COMMENT_TOKENS_SQL),
    (words.word_count_job, words.WORD_COUNT_SQL),
    (words.word_count_normalized_job, words.WORD_COUNT_NORMALIZED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_tokenising_rules_on_made_up_lines(spark):
    # Made-up comment lines for the test.
    lines = spark.createDataFrame(
        [("a.txt", 1, "This is  a file. This\tis"), ("a.txt", 2, "   "), ("a.txt", 3, "ÉTÉ été Été!")],
        "file_name string, line_no bigint, text string")
    counts = {r["word"]: r["n"] for r in words.word_count(lines).collect()}
    assert counts == {"This": 1, "is": 1, "a": 1, "file.": 1, "This\tis": 1, "ÉTÉ": 1, "été": 1, "Été!": 1}
    norm = {r["word"]: (r["n"], r["lines"]) for r in words.word_count_normalized(lines).collect()}
    assert norm["été"] == (3, 1) and norm["this"] == (2, 1) and norm["file"] == (1, 1)
    toks = [(r["line_no"], r["pos"], r["token"]) for r in words.comment_tokens(lines).orderBy("line_no", "pos").collect()]
    assert toks[:3] == [(1, 1, "This"), (1, 2, "is"), (1, 3, "a")] and all(t[0] != 2 for t in toks)


def test_decomposed_letters_count_as_the_composed_word(spark):
    # Made-up lines: the same word precomposed and as base letters plus combining accents.
    lines = spark.createDataFrame(
        [("b.txt", 1, "Été"), ("b.txt", 2, "Été plain")], "file_name string, line_no bigint, text string")
    counts = {r["word"]: (r["n"], r["lines"]) for r in words.word_count_normalized(lines).collect()}
    assert counts == {"été": (2, 2), "plain": (1, 1)}
