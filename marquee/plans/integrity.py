"""Contradictions within and between the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.integrity import conflicting_ids, rows_by_id
from marquee.sources.tables import Tables


def source_integrity_findings(spark: SparkSession, base: str) -> DataFrame:
    """Every id at which the source tables contradict each other or themselves:
    copies that differ, titles both learned from and scored, titles without credits,
    credits without a title, and catalogue entries that differ between files."""
    t = Tables(spark, base)
    held = rows_by_id({"learned": [(t.titles, "tconst")], "scored": [(t.hidden_titles, "tconst")],
                       "credits": [(t.directing, "movie"), (t.writing, "movie")]})
    titles = F.col("learned") + F.col("scored")
    cases = [("trained_and_scored", (F.col("learned") > 0) & (F.col("scored") > 0), titles),
             ("title_without_credit", (titles > 0) & (F.col("credits") == 0), titles),
             ("credit_without_title", titles == 0, F.col("credits"))]
    found = held.select("id", F.explode(F.array_compact(F.array(*[
        F.when(case, F.struct(F.lit(name).alias("finding"), rows.alias("rows"))) for name, case, rows in cases]))).alias("f"))
    return (found.select("f.finding", "id", "f.rows")
            .unionByName(conflicting_ids(t.titles, "tconst").withColumn("finding", F.lit("conflicting_copies")))
            .unionByName(conflicting_ids(t.catalogue, "movie_id", ("source_file",)).withColumn("finding", F.lit("catalogue_conflict"))))


SOURCE_INTEGRITY_FINDINGS_SQL = """
WITH both_titles AS (SELECT tconst FROM titles UNION ALL SELECT tconst FROM hidden_titles),
credits AS (SELECT movie FROM directing UNION ALL SELECT movie FROM writing)
SELECT 'conflicting_copies' AS finding, tconst AS id, count(*) AS rows FROM titles
WHERE tconst IN (SELECT tconst FROM (SELECT DISTINCT * FROM titles) GROUP BY tconst HAVING count(*) > 1) GROUP BY tconst
UNION ALL
SELECT 'trained_and_scored', tconst, count(*) FROM both_titles
WHERE tconst IN (SELECT tconst FROM titles) AND tconst IN (SELECT tconst FROM hidden_titles) GROUP BY tconst
UNION ALL
SELECT 'title_without_credit', tconst, count(*) FROM both_titles WHERE tconst NOT IN (SELECT movie FROM credits) GROUP BY tconst
UNION ALL
SELECT 'credit_without_title', movie, count(*) FROM credits WHERE movie NOT IN (SELECT tconst FROM both_titles) GROUP BY movie
UNION ALL
SELECT 'catalogue_conflict', movie_id, count(*) FROM catalogue
WHERE movie_id IN (SELECT movie_id FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM catalogue) GROUP BY movie_id HAVING count(*) > 1)
GROUP BY movie_id"""
