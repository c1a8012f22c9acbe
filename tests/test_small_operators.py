"""Small building blocks on hand-made rows: lookups, exact genre match, seen filtering,
text ordering, stored-list cuts and list replacement."""
from reelrank.operators.catalog import key_exists, lookup
from reelrank.operators.statistics import genre_membership, newest_items


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lookup_and_exists(spark):
    films = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2")], "mid long, name string")
    keys = spark.createDataFrame([(2,), (2,), (5,)], "mid long")
    assert rows(lookup(films, keys, ["mid"])) == [(2, "b"), (2, "b2")]
    assert rows(key_exists(keys, films, ["mid"])) == [(2, True), (2, True), (5, False)]


def test_genre_match_modes(spark):
    films = spark.createDataFrame([(1, "Musical|Sci-Fi"), (2, "music|Drama"), (3, None)], "mid long, genres string")
    genres = spark.createDataFrame([("Music",), ("Science",), ("Drama",)], "genre string")
    assert rows(genre_membership(films, genres)) == [(1, "Music"), (2, "Drama"), (2, "Music")]
    assert rows(genre_membership(films, genres, match="exact")) == [(2, "Drama"), (2, "Music")]


def test_newest_by_date_or_text(spark):
    films = spark.createDataFrame([(1, "x", "September 1, 1999"), (2, "y", "April 1, 2010")], "mid long, name string, issue string")
    assert [r.mid for r in sorted(newest_items(films, 2).collect(), key=lambda r: r.rank)] == [2, 1]
    assert [r.mid for r in sorted(newest_items(films, 2, order="text").collect(), key=lambda r: r.rank)] == [1, 2]


def test_empty_genre_is_in_every_genre_text(spark):
    films = spark.createDataFrame([(1, "Drama"), (2, ""), (3, None)], "mid long, genres string")
    genres = spark.createDataFrame([("",), ("Drama",), ("A genre longer than any text",)], "genre string")
    assert rows(genre_membership(films, genres)) == [(1, ""), (1, "Drama")]
    assert rows(genre_membership(films, genres.limit(0))) == []


def test_rounding_leaves_large_doubles_alone(spark):
    from reelrank.functions.numeric import round6

    df = spark.createDataFrame([(1e13,), (-1e13,), (2.5e14,), (1.79050249,), (-0.0000005,)], "x double")
    assert [r[0] for r in df.select(round6(df.x)).collect()] == [1e13, -1e13, 2.5e14, 1.790502, -0.000001]


def test_final_line_break_is_text(spark):
    from reelrank.functions.text import java_split

    df = spark.createDataFrame([("a,b,\n",), ("a,b,,",)], "x string")
    assert [r[0] for r in df.select(java_split(df.x, ",")).collect()] == [["a", "b", "\n"], ["a", "b"]]
    films = spark.createDataFrame([(1, "April 1, 2010\n"), (2, "April 1, 2010")], "mid long, issue string")
    from reelrank.operators.statistics import release_date

    assert [r[0] is None for r in films.select(release_date(films.issue)).collect()] == [True, False]


def test_control_characters_do_not_pass_as_ids(spark):
    from reelrank.sources.loader import read_tag_file

    lines = spark.createDataFrame([(1, "tags", "\x011,2,fun,3\r"), (2, "tags", " 1 ,2,fun,3\r")], "line_id long, file string, value string")
    accepted, rejected = read_tag_file(lines)
    assert [r.line_id for r in accepted.collect()] == [2] and [r.reason for r in rejected.collect()] == ["bad uid"]


def test_equal_scores_have_no_error(spark):
    from reelrank.operators.factorization import leave_one_user_out_rmse

    ratings = spark.createDataFrame([(u, 1, 0.7) for u in range(7)], "uid long, mid long, score double")
    assert abs(leave_one_user_out_rmse(ratings).first()["rmse"]) < 1e-12


def test_pack_by_score_orders_and_breaks_ties(spark):
    from reelrank.functions.ranking import pack_by_score

    df = spark.createDataFrame([(1, 5, 0.7), (1, 3, 0.9), (1, 4, 0.7), (2, 9, 0.1)], "mid long, other_mid long, score double")
    got = {r.mid: [tuple(x) for x in r.recs] for r in pack_by_score(df, "mid", item="other_mid").collect()}
    assert got == {1: [(3, 0.9), (4, 0.7), (5, 0.7)], 2: [(9, 0.1)]}


def test_film_pages(spark):
    from reelrank.operators.catalog import film_pages
    from reelrank.schemas import FILM_COLUMNS

    film = lambda mid, name, descri=None: (mid, name, descri, *[None] * 7)
    films = spark.createDataFrame([film(1, "B"), film(1, "A", "x"), film(1, "A"), film(2, "C"), film(3, "D")], "mid long, " + ", ".join(f"{c} string" for c in FILM_COLUMNS[1:]))
    averages = spark.createDataFrame([(2, 4.5), (9, 1.0)], "mid long, avg_score double")
    tags = spark.createDataFrame([(7, 1, "b", 5), (7, 1, "b", 5), (3, 1, "c", 5), (9, 1, "a", 6), (1, 9, "z", 1)], "uid long, mid long, tag string, ts long")
    # The list of film 1 has its first two places filled; film 9 is not in the catalogue.
    similar = spark.createDataFrame([(1, 1, 9), (1, 2, 2), (1, 3, 3), (2, 1, 1)], "mid long, rank int, other_mid long")
    pages = {r.mid: r for r in film_pages(films, averages, tags, similar, shown=2).collect()}
    assert sorted(pages) == [1, 2, 3]
    assert (pages[1].name, pages[1].descri, pages[1].avg_score, pages[1].tags) == ("A", None, 0.0, ["c", "b", "b", "a"])
    assert [tuple(x) for x in pages[1].similar] == [(2, "C", 4.5)] and [tuple(x) for x in pages[2].similar] == [(1, "A", 0.0)]
    assert pages[3].tags == [] and pages[3].similar == []
