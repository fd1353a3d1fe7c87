"""Film search terms: a positional term index and all-terms search.

Tokenizing, numbering and stop-word removal are built-in expressions
(``regexp_extract_all``, ``posexplode``), so the index builds inside
whole-stage codegen with no Python on the rows. Terms are not stemmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The standard English stop-word list of the search configuration
# (the Snowball English list, 127 words), in its published order.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers",
    "herself", "it", "its", "itself", "they", "them", "their", "theirs", "themselves",
    "what", "which", "who", "whom", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does",
    "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until",
    "while", "of", "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then", "once", "here",
    "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now",
]

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: F.Column) -> F.Column:
    """Lower-cased tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def build_term_index(
    df: DataFrame, id_col: str = "film_id", cols: Sequence[str] = ("title", "description")
) -> DataFrame:
    """One row per document and distinct term, with 1-based positions ascending.

    The text is the given columns joined by one space (NULL counts as empty).
    Positions count every token, stop words included.
    """
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])
    exploded = df.select(
        F.col(id_col), F.posexplode(tokens(text)).alias("_pos", "term")
    ).filter(~F.col("term").isin(ENGLISH_STOP_WORDS))
    return exploded.groupBy(id_col, "term").agg(
        F.sort_array(F.collect_list((F.col("_pos") + 1).cast("int"))).alias("positions")
    )


def update_term_index(
    index: DataFrame, changed: DataFrame, removed: DataFrame | None = None, id_col: str = "film_id"
) -> DataFrame:
    """The index after some documents were added or changed, and others removed.

    Only the texts of ``changed`` are read. Its rows replace those of the same ids.
    """
    gone = changed.select(id_col) if removed is None else changed.select(id_col).unionByName(removed.select(id_col))
    return index.join(gone, id_col, "left_anti").unionByName(build_term_index(changed, id_col))


def search_terms(index: DataFrame, terms: Sequence[str], id_col: str = "film_id") -> DataFrame:
    """Ids whose index holds every given term (matched whole, lower-cased)."""
    wanted = sorted({t.lower() for t in terms})
    if not wanted:
        return index.select(id_col).limit(0)
    return (
        index.filter(F.col("term").isin(wanted))
        .groupBy(id_col)
        .agg(F.count_distinct("term").alias("_n"))
        .filter(F.col("_n") == len(wanted))
        .select(id_col)
    )


def search_films(film: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Films whose title or description holds all the given words."""
    hits = search_terms(build_term_index(film), terms)
    return film.select("film_id", "title").join(hits, "film_id", "left_semi")


_STOP_LIST = ", ".join(f"'{w}'" for w in ENGLISH_STOP_WORDS)

BUILD_FILM_TERM_INDEX_SQL = f"""
WITH t AS (SELECT film_id, regexp_extract_all(lower(title || ' ' || COALESCE(description, '')),
                                              '[\\p{{L}}\\p{{N}}]+') AS toks FROM film),
u AS (SELECT film_id, unnest(toks) AS term, unnest(generate_series(1, len(toks))) AS pos FROM t)
SELECT film_id, term, list_sort(list(CAST(pos AS INTEGER))) AS positions
FROM u WHERE term NOT IN ({_STOP_LIST}) GROUP BY film_id, term
"""

SEARCH_FILMS_SQL = f"""
WITH idx AS ({BUILD_FILM_TERM_INDEX_SQL})
SELECT f.film_id, f.title FROM film f
WHERE f.film_id IN (SELECT film_id FROM idx WHERE term IN ('lantern', 'detective')
                    GROUP BY film_id HAVING COUNT(DISTINCT term) = 2)
"""
