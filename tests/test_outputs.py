"""What jobs write, stated by hand: results are exact, and an existing target is never replaced."""

import pytest
from pyspark.errors import AnalysisException

from logflow.plans.search import daily_top_keywords, save_daily_top_keywords
from logflow.plans.students import good_students_json
from logflow.plans.traffic import (
    device_daily_traffic,
    export_uploads,
    top_devices,
    total_traffic,
)
from logflow.sources.files import read_lines, write_json_lines, write_table_text


def test_good_students_as_json_lines(spark, tmp_path):
    # Made-up pupils: a repeated name, an empty one, a missing one and one without scores.
    students = [("Ilse", 14), ("Ilse", 17), ("Tomek", 16), ("Ravi", None), ("", 15), (None, 18),
                ("Oona", 13)]
    scores = [("Tomek", 79), ("Ilse", 94), ("Ravi", 80), ("", 100), (None, 91), ("Ravi", None),
              ("Quill", 85)]
    paths = [str(tmp_path / name) for name in ("students", "scores", "good")]
    write_json_lines(spark.createDataFrame(students, "name string, age bigint"), paths[0])
    write_json_lines(spark.createDataFrame(scores, "name string, score bigint"), paths[1])
    got = good_students_json(spark, *paths)
    assert {tuple(r) for r in got.collect()} == {
        ("Ilse", 14, 94), ("Ilse", 17, 94), ("Ravi", None, 80), ("", 15, 100)}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        good_students_json(spark, *paths)


def test_upload_export_fails_if_its_folder_exists(spark, tmp_path):
    rows = spark.createDataFrame(
        [("d1", 1, 5, 0), ("d1", 2, 6, 0), ("d\r2", 3, 7, 0), ("d3", 4, 2**63 - 1, 0),
         ("d3", 5, 1, 0)],
        "device_id string, ts_ms bigint, up_traffic bigint, down_traffic bigint")
    out = str(tmp_path / "uploads")
    assert sorted(r[0] for r in export_uploads(rows, out).collect()) == [
        "d\r2\t7", "d1\t11", "d3\t9223372036854775808"]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_uploads(rows.limit(1), out)
    assert read_lines(spark, out).count() == 3


def test_saved_ranking_fails_if_its_table_exists(spark, tmp_path):
    rows = spark.sql("""
        SELECT DATE '2026-03-02' AS search_date, u AS user_name, k AS keyword, 'c' AS city,
               'web' AS platform, '1.0' AS app_version
        FROM VALUES ('u1', 'a'), ('u2', 'a'), ('u1', 'b'), ('u1', 'b') AS t(u, k)""")
    ranking = daily_top_keywords(rows, [], [], [])
    path = str(tmp_path / "ranking")
    saved = save_daily_top_keywords(ranking, "ranking_of_the_test", path)
    assert sorted((r.keyword, r.uv) for r in saved.collect()) == [("a", 2), ("b", 1)]
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_ALREADY_EXISTS|already exists"):
        save_daily_top_keywords(ranking.limit(0), "ranking_of_the_test", path)
    assert spark.table("ranking_of_the_test").count() == 2


def test_a_corrupt_counter_leaves_the_other_devices_in_the_report(spark):
    rows = spark.createDataFrame(
        [("d1", 1, 2**62, 3), ("d1", 2, 2**62, 4), ("d2", 3, 7, 1)],
        "device_id string, ts_ms bigint, up_traffic bigint, down_traffic bigint")
    assert [tuple(r)[:3] for r in top_devices(rows).collect()] == [("d2", 7, 1), ("d1", None, 7)]
    assert tuple(total_traffic(rows).first()) == (3, None, 8)
    daily = {r.device_id: r.up_traffic for r in device_daily_traffic(rows).collect()}
    assert daily == {"d1": None, "d2": 7}


def test_a_newline_cannot_enter_the_text_layout_of_tables(spark, tmp_path):
    rows = spark.createDataFrame([("two\nlines", 1)], "name string, age bigint")
    with pytest.raises(Exception, match="newline"):
        write_table_text(rows, str(tmp_path / "students"))
