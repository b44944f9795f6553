"""SQL fragments shared by the plain-SQL statements, over the source tables,
of what several jobs return. Tests run them on DuckDB and compare with the
Spark jobs."""

from __future__ import annotations

from marquee.functions.text import LATIN_EXPANSIONS, ascii_fold_table


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def year_sql(col: str) -> str:
    """A text year counts only when its trimmed text is 1 to 4 ASCII digits."""
    return (f"CASE WHEN regexp_full_match(trim({col}), '[0-9]{{1,4}}') "
            f"THEN CAST(trim({col}) AS INTEGER) END")


YEAR_SQL = f"coalesce({year_sql('startYear')}, {year_sql('endYear')})"


def normalize_key_sql(col: str) -> str:
    expr = col
    for letter, expansion in LATIN_EXPANSIONS.items():
        expr = f"replace({expr}, {_quote(letter)}, {_quote(expansion)})"
    src, dst = ascii_fold_table()
    return f"lower(translate({expr}, {_quote(src)}, {_quote(dst)}))"


def first_int_sql(col: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({col}, '([0-9]+)', 1), '') AS INTEGER)"


TITLE_ORDER = ("numVotes DESC NULLS LAST, \"index\", tconst, primaryTitle NULLS FIRST, "
               "originalTitle NULLS FIRST, startYear NULLS FIRST, endYear NULLS FIRST, "
               "runtimeMinutes NULLS FIRST, numVotes NULLS FIRST, label NULLS FIRST")

# Titles resolved to one row per tconst.
RESOLVED_CTE = f"""resolved AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY {TITLE_ORDER}) AS rn
    FROM titles) WHERE rn = 1)"""

# Training statistics over resolved titles: truncated median votes, mean
# runtime and median year.
FILLS_CTE = f"""fills AS (
  SELECT CAST(trunc(median(numVotes)) AS DOUBLE) AS v,
         CAST(trunc(avg(runtimeMinutes)) AS INTEGER) AS r,
         CAST(trunc(median({YEAR_SQL})) AS INTEGER) AS y
  FROM resolved)"""

# Resolved training rows and hidden rows with raw (unimputed) values.
BOTH_CTE = f"""both_rows AS (
  SELECT 'train' AS split, "index", tconst, primaryTitle, originalTitle, startYear, endYear,
         runtimeMinutes, numVotes, label FROM resolved
  UNION ALL
  SELECT split, "index", tconst, primaryTitle, originalTitle, startYear, endYear,
         runtimeMinutes, numVotes, CAST(NULL AS BOOLEAN) FROM hidden_titles)"""

KNOWN_EDGES_CTE = r"""edges AS (
  SELECT 'director' AS role, movie, director AS person, rec FROM directing
  UNION ALL
  SELECT 'writer', movie, writer, rec FROM writing),
known AS (SELECT * FROM edges WHERE person IS NOT NULL AND person <> '\N')"""

MEANS_CTE = """means AS (
  SELECT k.role, k.person, count(*) AS labelled_edges, avg(CAST(r.label AS INTEGER)) AS label_mean
  FROM known k JOIN resolved r ON k.movie = r.tconst
  WHERE r.label IS NOT NULL GROUP BY k.role, k.person),
scores AS (
  SELECT k.role, k.movie, avg(m.label_mean) AS score
  FROM known k LEFT JOIN means m ON k.role = m.role AND k.person = m.person
  GROUP BY k.role, k.movie)"""

PRIORITY_CTE = """ranked_cat AS (
  SELECT c.*, coalesce(f.priority, 17) AS priority
  FROM catalogue c LEFT JOIN catalogue_files f ON c.source_file = f.file_name)"""

CAT_COLS = ("movie_id, movie_name, year, certificate, runtime, genre, rating, description, "
            "director, director_id, star, star_id, votes, gross, source_file")
CAT_ORDER = ", ".join(f"{c} NULLS FIRST" for c in CAT_COLS.split(", "))

WINNERS_CTE = f"""keyed_cat AS (
  SELECT *, {normalize_key_sql('movie_name')} AS name_key,
         {first_int_sql('runtime')} AS runtime_min, {first_int_sql('year')} AS year_num
  FROM ranked_cat),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY name_key, runtime_min, year_num
                                 ORDER BY priority, {CAT_ORDER}) AS rn,
           count(*) OVER (PARTITION BY name_key, runtime_min, year_num) AS candidates
    FROM keyed_cat
    WHERE name_key IS NOT NULL AND runtime_min IS NOT NULL AND year_num IS NOT NULL)
  WHERE rn = 1)"""

LINK_CTE = f"""linked AS (
  SELECT b.*, CASE WHEN w.movie_id IS NULL THEN 0 ELSE 1 END AS matched,
         w.movie_id AS cat_movie_id, w.source_file AS cat_source_file,
         w.star AS cat_star, w.gross AS cat_gross, w.genre AS cat_genre,
         w.certificate AS cat_certificate
  FROM both_rows b LEFT JOIN winners w
    ON {normalize_key_sql('b.primaryTitle')} = w.name_key
   AND b.runtimeMinutes = w.runtime_min
   AND {YEAR_SQL.replace('startYear', 'b.startYear').replace('endYear', 'b.endYear')} = w.year_num)"""


def genre_flags_sql(col: str, default_zero: bool = True) -> str:
    from marquee.functions.flags import GENRES, flag_name

    return ", ".join(
        f"coalesce(CAST(contains(lower({col}), '{g}') AS INTEGER), 0) AS {flag_name('genre_', g)}"
        for g in GENRES)


def certificate_flags_sql(col: str) -> str:
    from marquee.functions.flags import CERTIFICATES, flag_name

    return ", ".join(
        f"CAST(lower(coalesce({col}, 'Not Rated')) = {_quote(t.lower())} AS INTEGER) "
        f"AS {flag_name('movie_rating_', t)}" for t in CERTIFICATES)
