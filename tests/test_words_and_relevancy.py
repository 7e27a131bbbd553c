"""Hand-made saved words and articles, with ties, repeats and misses."""

import datetime as dt

from tally.operators import words
from tally.sources.tables import read_table

WORDS = "word_id bigint, user_id bigint, word string, hit_count bigint"
ROWS = [(1, 2, "ipsum", 120), (2, 2, "gristle", 15), (3, 2, "onomatopoeia", 15),
        (4, 3, "ipsum", 130), (5, 3, "ipsum", 130), (6, 3, "o'clock", 900)]


def test_listings_and_extremes(spark):
    saved = spark.createDataFrame(ROWS, WORDS)
    users = spark.createDataFrame([(1, "root", "x", True, False), (2, "a", "x", False, False),
                                   (3, "b", "x", False, False), (4, "c", "x", False, False),
                                   (5, "d", "x", False, None)],
                                  "user_id bigint, username string, password_hash string, admin boolean, deleted boolean")
    assert [r.word_id for r in words.trend_words(saved).orderBy("position").collect()] == [6, 4, 5, 1, 2, 3]
    assert [r.word_id for r in words.all_words(saved).orderBy("position").collect()] == [6, 4, 5, 1, 2, 3]
    lists = {(r.user_id, r.position): r.word_id for r in words.user_word_lists(saved).collect()}
    assert lists == {(2, 1): 1, (2, 2): 2, (2, 3): 3, (3, 1): 6, (3, 2): 4, (3, 3): 5}
    assert words.distinct_user_words(saved).where("user_id = 3").count() == 2
    counts = {r.user_id: r.saved_count for r in words.saved_word_counts(saved, users).collect()}
    assert counts == {1: 0, 2: 3, 3: 3, 4: 0}
    ext = {(r.user_id, r.word, r.extreme) for r in words.user_word_extremes(saved).collect()}
    assert {(2, "ipsum", "most"), (2, "gristle", "least"), (2, "onomatopoeia", "least")} <= ext
    top = {(r.word, r.extreme) for r in words.global_word_extremes(saved).collect()}
    assert top == {("o'clock", "most"), ("gristle", "least"), ("onomatopoeia", "least")}
    freq = {r.word: (r.saves, r.users, r.most) for r in words.query_frequency(saved).collect()}
    assert freq["ipsum"] == (3, 2, True) and freq["o'clock"] == (1, 1, False)
    page = words.top_words_page(saved, page_size=4).orderBy("position").collect()
    assert [(r.position, r.word_id) for r in page] == [(1, 6), (2, 4), (3, 5), (4, 1)]


def test_approx_frequency_within_ten_percent(spark):
    rows = [(i, i % 997, "hot" if i % 3 else f"w{i % 50}", 1) for i in range(20000)]
    saved = spark.createDataFrame(rows, WORDS)
    exact = {r.word: r.users for r in words.query_frequency(saved).collect()}
    for r in words.approx_query_frequency(saved).collect():
        assert abs(r.users_estimate - exact[r.word]) <= 0.1 * exact[r.word]


def test_approx_frequency_within_ten_percent_on_whole_tables(spark, sf001, odd_dir):
    from tally.sources.tables import read_table

    for folder in (sf001, odd_dir):
        saved = read_table(spark, folder, "saved_words")
        exact = {r.word: r.users for r in words.query_frequency(saved).collect()}
        for r in words.approx_query_frequency(saved).collect():
            assert abs(r.users_estimate - exact[r.word]) <= 0.1 * exact[r.word]


def test_estimates_of_few_savers_are_exact(spark):
    """Words saved very often by five users each."""
    saves = spark.range(300 * 1100).selectExpr("id as word_id", "id % 5 as user_id", "concat('w', id % 300) as word", "1L as hit_count")
    expected = words.query_frequency(saves).select("word", "users").collect()
    found = {r["word"]: r["users_estimate"] for r in words.approx_query_frequency(saves).collect()}
    assert found == {r["word"]: float(r["users"]) for r in expected}
