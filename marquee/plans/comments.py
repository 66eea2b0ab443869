"""Word statistics over the comment texts.

A word is a maximal run of characters between white space, where white space is the 29 code
points Python's ``str.split()`` treats as blanks (the ideographic space U+3000 and the no-break
space U+00A0 among them).  Words keep case, punctuation and their exact code points; Chinese is
not segmented.  Every row counts, repeated deliveries included.

The ``*_SQL`` constants state the same results as DuckDB SQL over a table named
``film_comments``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import first_item, non_empty
from marquee.operators.ranking import top_n_per_group
from marquee.operators.words import tokenize, top_words_per_group, word_count
from marquee.plans.latest import FILMS_LATEST_SQL, latest_films

# Most used words kept per film.
WORDS_PER_FILM = 3
# Most typical words kept per genre.
WORDS_PER_GENRE = 10


def tokenize_comments(comments: DataFrame) -> DataFrame:
    """One row per word occurrence: ``comment_id``, 1-based ``position`` and ``word``."""
    return tokenize(comments, "text", keep=["comment_id"], with_position=True)


def comment_word_count(comments: DataFrame) -> DataFrame:
    """Occurrences of every word over all comment texts."""
    return word_count(comments, "text")


def comment_words_by_film(comments: DataFrame, n: int = WORDS_PER_FILM) -> DataFrame:
    """The ``n`` most used words of each film's comments (comments without a film left out).

    The comments of a film are counted together; only the film that receives a tenth of all comments is
    spread over many tasks, by its words, before its few top words are ranked.
    """
    return top_words_per_group(comments, "film_id", "text", n=n, rank_name="word_rank")


def unique_comment_word_count(comments: DataFrame) -> DataFrame:
    """Occurrences of every word, counting each comment once however often it was delivered.

    Copies of a comment share its id and text, so only those two columns are shuffled to
    remove them before the words are counted.
    """
    return word_count(comments.select("comment_id", "text").distinct(), "text")


def comment_volume_by_film(comments: DataFrame, films: DataFrame) -> DataFrame:
    """Distinct comments and commenting days (UTC) per film, with the votes of its latest crawl.

    Films without comments have 0, films missing from the catalog no votes.  Copies of a comment are
    reduced before days are counted, and days per film are few, so no film is gathered in one task.
    """
    named = comments.where(F.col("film_id").isNotNull())
    day = F.floor(F.unix_micros("posted_at") / F.lit(86_400_000_000)).alias("day")
    comment_count = named.select("film_id", "comment_id").distinct().groupBy("film_id").agg(
        F.count(F.lit(1)).alias("comment_count")
    )
    comment_days = named.select("film_id", day).distinct().groupBy("film_id").agg(
        F.count(F.lit(1)).alias("comment_days")
    )
    votes = films.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(
        F.max(F.struct("crawled_at", "rating_count"))["rating_count"].alias("rating_count")
    )
    return votes.join(comment_count.join(comment_days, "film_id"), "film_id", "full").select(
        "film_id",
        F.coalesce("comment_count", F.lit(0)).alias("comment_count"),
        F.coalesce("comment_days", F.lit(0)).alias("comment_days"),
        "rating_count",
    )


def genre_comment_words(comments: DataFrame, films: DataFrame, n: int = WORDS_PER_GENRE) -> DataFrame:
    """The ``n`` words that set the comments on each main genre apart from all others.

    Words rank by log-likelihood: how unlikely their count ``a`` in the genre and ``b`` elsewhere would be
    if the genre used them as often as all comments do.  Only words more frequent than that qualify.
    Each comment counts once, for the main genre of its film's latest crawl.

    Comments meet their films before they are split, where Spark can divide a hot film's rows; from then
    on only counts per genre and word travel.
    """
    genres = latest_films(films).select("film_id", first_item("genres").alias("main_genre"))
    texts = comments.select("comment_id", "film_id", "text").where(F.col("film_id").isNotNull()).distinct()
    counts = (
        tokenize(texts.join(genres.where(non_empty("main_genre")), "film_id"), "text", keep=["main_genre"])
        .groupBy("main_genre", "word")
        .agg(F.count(F.lit(1)).alias("a"))
    )
    sizes = counts.groupBy("main_genre").agg(F.sum("a").alias("c"))
    total = sizes.agg(F.sum("c")).scalar()
    # Products of two counts outgrow a long.
    a, used, c, n_words = (F.col(name).cast("double") for name in ("a", "used", "c", "n"))
    expected, b = c * used / n_words, used - a
    surplus = a * F.ln(a / expected) + F.when(b > 0, b * F.ln(b / ((n_words - c) * used / n_words))).otherwise(0.0)
    scored = (
        counts.withColumn("used", F.sum("a").over(Window.partitionBy("word")))
        .join(sizes, "main_genre")
        .withColumn("n", total)
        .where(a > expected)
        .select("main_genre", "word", F.col("a").alias("word_count"), (2 * surplus).alias("keyness"))
    )
    ranked = top_n_per_group(scored, ["main_genre"], [F.col("keyness").desc(), F.col("word").asc()], n, "word_rank")
    return ranked.select("main_genre", F.col("word_rank").cast("int"), "word", "word_count", "keyness")


def line_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per distinct line with ``occurrences``, its count over all lines."""
    return lines.groupBy(F.col(column).alias("line")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

# A word: a maximal run of characters that are not among the 29 blank code points.
_WORD = (
    r"[^\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

WORD_COUNT_SQL = f"""SELECT word, COUNT(*) AS word_count
FROM (SELECT unnest(regexp_extract_all(text, '{_WORD}')) AS word FROM film_comments)
GROUP BY word"""

UNIQUE_COMMENT_WORD_COUNT_SQL = f"""SELECT word, COUNT(*) AS word_count
FROM (SELECT unnest(regexp_extract_all(text, '{_WORD}')) AS word
      FROM (SELECT DISTINCT comment_id, text FROM film_comments))
GROUP BY word"""

TOP_WORDS_SQL = f"""{WORD_COUNT_SQL}
ORDER BY word_count DESC, word ASC LIMIT 10"""

TOKENIZE_WORDS_SQL = f"""SELECT comment_id, CAST(generate_subscripts(words, 1) AS INTEGER) AS position,
       unnest(words) AS word
FROM (SELECT comment_id, regexp_extract_all(text, '{_WORD}') AS words FROM film_comments)"""

COMMENT_WORDS_BY_FILM_SQL = f"""WITH counts AS (
    SELECT film_id, word, COUNT(*) AS word_count
    FROM (SELECT film_id, unnest(regexp_extract_all(text, '{_WORD}')) AS word
          FROM film_comments WHERE film_id IS NOT NULL)
    GROUP BY film_id, word),
ranked AS (
    SELECT film_id, CAST(ROW_NUMBER() OVER (PARTITION BY film_id
               ORDER BY word_count DESC, word ASC) AS INTEGER) AS word_rank, word, word_count
    FROM counts)
SELECT * FROM ranked WHERE word_rank <= 3"""

GENRE_COMMENT_WORDS_SQL = f"""WITH latest AS ({FILMS_LATEST_SQL}),
counts AS (
    SELECT main_genre, word, COUNT(*) AS a
    FROM (SELECT split_part(genres, '/', 1) AS main_genre, unnest(regexp_extract_all(text, '{_WORD}')) AS word
          FROM (SELECT DISTINCT comment_id, film_id, text FROM film_comments) JOIN latest USING (film_id)
          WHERE genres IS NOT NULL AND split_part(genres, '/', 1) <> '')
    GROUP BY ALL),
sums AS (
    SELECT *, SUM(a) OVER (PARTITION BY word) - a AS b, SUM(a) OVER (PARTITION BY main_genre) AS c,
           SUM(a) OVER () - SUM(a) OVER (PARTITION BY main_genre) AS d
    FROM counts),
scored AS (
    SELECT *, 2 * (a * ln(a / (c * (a + b) / (c + d)))
                   + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END) AS keyness
    FROM sums WHERE a * (c + d) > c * (a + b))
SELECT main_genre, CAST(ROW_NUMBER() OVER (PARTITION BY main_genre ORDER BY keyness DESC, word) AS INTEGER)
           AS word_rank, word, a AS word_count, keyness
FROM scored QUALIFY word_rank <= 10"""
