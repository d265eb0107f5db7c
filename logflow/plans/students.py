"""Student and exam-score jobs: filters, groupings, joins, a cogroup, JSON and catalog tables.

Names compare exactly (case and trailing spaces matter) and a null name never matches in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators.joins import cogroup_lists
from logflow.operators.ranking import sorted_with_position
from logflow.sources.files import (
    read_json_lines,
    read_table_text,
    write_json_lines,
)
from logflow.sources.tables import read_table

STUDENT_JSON_SCHEMA = "name string, age bigint"
SCORE_JSON_SCHEMA = "name string, score bigint"
GOOD_STUDENT_SCHEMA = "name string, age int, score int"


def adult_students(students: DataFrame, min_age: int = 20) -> DataFrame:
    """Student rows older than ``min_age``; null ages are left out, duplicates kept."""
    return students.where(F.col("age") > min_age).select("name", "age")


def students_by_age(students: DataFrame) -> DataFrame:
    """Number of student rows per age (null ages form one group)."""
    return students.groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def students_by_score(scores: DataFrame) -> DataFrame:
    """Scored rows in ascending score order (then name, nulls first) with a 1-based position."""
    scored = scores.where(F.col("score").isNotNull()).select("score", "name")
    order = [F.asc("score"), F.asc_nulls_first("name")]
    return sorted_with_position(scored, order).select("pos", "score", "name")


def score_sum_by_name(scores: DataFrame) -> DataFrame:
    """Per name (null names as one group): sum and count of non-null scores, and all rows."""
    return scores.groupBy("name").agg(
        F.sum("score").alias("total"), F.count("score").alias("scores"),
        F.count(F.lit(1)).alias("rows"))


def student_score_join(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Every (student row, score row) pair with equal name; repeated names multiply."""
    return students.join(scores, "name", "inner").select("name", "age", "score")


def students_with_scores(students: DataFrame, scores: DataFrame,
                         threshold: int = 80) -> DataFrame:
    """Student rows with at least one score of ``threshold`` or more, each row once (semi-join)."""
    good = scores.where(F.col("score") >= threshold).select("name").distinct()
    return students.join(good, "name", "left_semi").select("name", "age")


def student_cogroup(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Per name on either side: sorted ages and sorted scores recorded under it."""
    return cogroup_lists(students, scores, "name", "age", "score", "ages", "scores")


def good_students(students: DataFrame, scores: DataFrame, threshold: int = 80) -> DataFrame:
    """Pairs of student and score rows with equal name and score >= ``threshold``, as ints."""
    good = scores.where(F.col("score") >= threshold)
    return students.join(good, "name", "inner").select(
        "name", F.col("age").cast("int").alias("age"), F.col("score").cast("int").alias("score"))


def good_students_json(spark: SparkSession, students_json: str, scores_json: str, out_dir: str,
                       threshold: int = 80, mode: str = "errorifexists") -> DataFrame:
    """Read students and scores from JSON Lines, write the good pairs as JSON Lines to
    ``out_dir`` and return them read back with an explicit schema."""
    students = read_json_lines(spark, students_json, STUDENT_JSON_SCHEMA)
    scores = read_json_lines(spark, scores_json, SCORE_JSON_SCHEMA)
    write_json_lines(good_students(students, scores, threshold), out_dir, mode)
    return read_json_lines(spark, out_dir, GOOD_STUDENT_SCHEMA)


def load_student_tables(spark: SparkSession, students_text: str, scores_text: str,
                        location: str) -> DataFrame:
    """(Re)create catalog tables ``student_infos`` and ``student_scores`` and load them.

    Inputs are text files in the default catalog-table layout.  Tables are dropped if they exist
    and created again with their files under ``location``; loading overwrites, so running the
    job twice leaves the same contents.  Returns ``student_infos`` read back.
    """
    spark.sql("DROP TABLE IF EXISTS student_infos")
    spark.sql("DROP TABLE IF EXISTS student_scores")
    spark.sql("CREATE TABLE IF NOT EXISTS student_infos (name STRING, age INT) USING parquet "
              f"LOCATION '{location}/student_infos'")
    spark.sql("CREATE TABLE IF NOT EXISTS student_scores (name STRING, score BIGINT) USING parquet "
              f"LOCATION '{location}/student_scores'")
    read_table_text(spark, students_text, "name string, age int").write.insertInto(
        "student_infos", overwrite=True)
    read_table_text(spark, scores_text, "name string, score bigint").write.insertInto(
        "student_scores", overwrite=True)
    return spark.table("student_infos")


GOOD_STUDENT_INFOS_QUERY = """
SELECT i.name, i.age, CAST(s.score AS INT) AS score
FROM student_infos i JOIN student_scores s ON i.name = s.name
WHERE s.score >= :threshold
"""


def good_students_table(spark: SparkSession, students_text: str, scores_text: str,
                        location: str, threshold: int = 80) -> DataFrame:
    """Load the catalog tables, join them in SQL, replace table ``good_student_infos`` with the
    result and return that table read back."""
    load_student_tables(spark, students_text, scores_text, location)
    result = spark.sql(GOOD_STUDENT_INFOS_QUERY, args={"threshold": threshold})
    spark.sql("DROP TABLE IF EXISTS good_student_infos")
    result.write.mode("overwrite").option("path", f"{location}/good_student_infos").saveAsTable(
        "good_student_infos")
    return spark.table("good_student_infos")


def _info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_info")


def _score(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_score")


def run_adult_students(spark: SparkSession, data_dir: str, min_age: int = 20) -> DataFrame:
    return adult_students(_info(spark, data_dir), min_age)


def run_students_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return students_by_age(_info(spark, data_dir))


def run_students_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return students_by_score(_score(spark, data_dir))


def run_score_sum_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_sum_by_name(_score(spark, data_dir))


def run_student_score_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_score_join(_info(spark, data_dir), _score(spark, data_dir))


def run_students_with_scores(spark: SparkSession, data_dir: str, threshold: int = 80) -> DataFrame:
    return students_with_scores(_info(spark, data_dir), _score(spark, data_dir), threshold)


def run_student_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_cogroup(_info(spark, data_dir), _score(spark, data_dir))


ADULT_STUDENTS_SQL = "SELECT name, age FROM student_info WHERE age > 20"

STUDENTS_BY_AGE_SQL = "SELECT age, count(*)::BIGINT AS n FROM student_info GROUP BY age"

STUDENTS_BY_SCORE_SQL = """
SELECT row_number() OVER (ORDER BY score, name NULLS FIRST)::BIGINT AS pos, score, name
FROM student_score WHERE score IS NOT NULL
"""

SCORE_SUM_BY_NAME_SQL = """
SELECT name, sum(score)::BIGINT AS total, count(score)::BIGINT AS scores, count(*)::BIGINT AS rows
FROM student_score GROUP BY name
"""

STUDENT_SCORE_JOIN_SQL = """
SELECT i.name, i.age, s.score FROM student_info i JOIN student_score s ON i.name = s.name
"""

STUDENTS_WITH_SCORES_SQL = """
SELECT name, age FROM student_info i
WHERE EXISTS (SELECT 1 FROM student_score s WHERE s.name = i.name AND s.score >= 80)
"""

STUDENT_COGROUP_SQL = """
WITH a AS (SELECT name, list_sort(list(age) FILTER (WHERE age IS NOT NULL)) AS ages
           FROM student_info GROUP BY name),
     b AS (SELECT name, list_sort(list(score) FILTER (WHERE score IS NOT NULL)) AS scores
           FROM student_score GROUP BY name)
SELECT coalesce(a.name, b.name) AS name, coalesce(a.ages, []::BIGINT[]) AS ages,
       coalesce(b.scores, []::BIGINT[]) AS scores
FROM a FULL JOIN b ON a.name IS NOT DISTINCT FROM b.name
"""
