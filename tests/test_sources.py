"""Small sources and column helpers."""

import pytest

from cohortline.operators import reshape
from cohortline.plans import labels
from cohortline.sources import files
from cohortline.sources.store import append_rows
from tests.helpers import assert_same_rows


def test_layout_from_header_only_csv(spark, tmp_path):
    path = tmp_path / "layout.csv"
    path.write_text("external_key,profile_id,created_at,last_update,tags:pets:cats,votes:acme\n")
    rows = files.read_layout_csv(spark, str(path)).orderBy("position").collect()
    assert [(r.position, r.column_name) for r in rows] == [
        (1, "external_key"), (2, "profile_id"), (3, "created_at"), (4, "last_update"),
        (5, "tags:pets:cats"), (6, "votes:acme")]


def test_each_extract_file_is_read_by_its_own_header(spark, tmp_path):
    # Made-up extract files: columns in another order, a further column, a field with a line break.
    (tmp_path / "AUDX_1.csv").write_text('"user_id";"created_at";"last_update";"D01";"D02"\n"u;1";"a\nb";"c";"0.1";"0.9"\n')
    (tmp_path / "AUDX_2.csv").write_text('"D02";"x";"user_id";"D01";"last_update";"created_at"\n"0.9";"?";"u2";"0.1";"c";""\n')
    (tmp_path / "other.csv").write_text('"z"\n"1"\n')
    schema = files.coded_schema(["D01", "D02"])
    rows = sorted(files.read_extracts(spark, str(tmp_path), schema, glob="AUDX_*.csv").collect())
    assert [tuple(r) for r in rows] == [("AUDX_1.csv", "u;1", "a\nb", "c", 0.1, 0.9), ("AUDX_2.csv", "u2", None, "c", 0.1, 0.9)]
    with pytest.raises(ValueError, match="lack columns"):
        files.read_extracts(spark, str(tmp_path), schema)


def test_labels_from_files_follow_each_header(spark, tmp_path):
    # Made-up tables and files: one score ties in both files, whose codes stand in opposite orders.
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    write("variable_dictionary", [(1, "a", "D01", "Age", "young"), (2, "b", "D02", "Age", "old"), (3, "c", "I001", "Pets", "Cats")],
          "position int, attribute string, variable string, category string, subcategory string")
    write("interest_keep_list", [("I001",)], "code string")
    write("user_demographics", [("u1", "Age", "old"), ("u9", "Age", "old")], "user_id string, category string, subcategory string")
    write("user_interests", [("u1", "Pets", "Dogs"), ("u9", "Pets", "Dogs"), ("u9", "Pets", "Dogs")],
          "user_id string, category string, subcategory string")
    folder = tmp_path / "files"
    folder.mkdir()
    times = '"Created.timestamp";"Last.Update"'
    (folder / "AUDX_20240101000000_20240101235959.csv").write_text(
        f'"user_id";{times};"D01";"D02";"I001"\n"u1";"";"t";"0.5";"0.5";"0.5"\n"u;""2\n";"";"t";"0.5";"0.5";""\n')
    (folder / "AUDX_20240102000000_20240102235959.csv").write_text(
        f'"user_id";{times};"I001";"D02";"D01";"new"\n"u3";"";"t";"0.1";"0.5";"0.5";"?"\n"";"";"t";"1.0";"1.0";"";""\n')
    (folder / "notes.csv").write_text('"x"\n"1"\n')
    got = labels.label_files(spark, str(tmp_path), str(folder))
    assert_same_rows(got.collect(), [
        ("demographic", "u1", "Age", "young"), ("demographic", 'u;"2\n', "Age", "young"), ("demographic", "u3", "Age", "old"),
        ("demographic", "u9", "Age", "old"), ("interest", "u1", "Pets", "Cats"), ("interest", "u3", "Pets", "Cats"),
        ("interest", "u9", "Pets", "Dogs"), ("interest", "u9", "Pets", "Dogs")])
    (folder / "AUDX_20240103000000_20240103235959.csv").write_text(f'"user_id";{times};"D01"\n')
    with pytest.raises(ValueError, match="I001"):
        labels.label_files(spark, str(tmp_path), str(folder))


def test_lines_are_numbered_across_splits(spark, tmp_path):
    texts = {f"{name}.csv": [f"{name} {i}" * (i % 7) for i in range(n)] for name, n in (("a", 900), ("b", 1), ("c", 400))}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = files.numbered_lines(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 1
        got = rows.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(got, [(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines)])


def test_append_rows_keeps_earlier_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([("u1", "Pets", "Cats")], "user_id string, category string, subcategory string")
    append_rows(a, path)
    append_rows(a, path)
    assert spark.read.parquet(path).count() == 2


def test_empty_columns_dropped_and_listed_columns_checked(spark):
    df = spark.createDataFrame([("u1", None, 0.5), ("u2", None, None)], "user_id string, D01 double, D02 double")
    assert reshape.drop_empty_columns(df, ["D01", "D02"]).columns == ["user_id", "D02"]
    assert [tuple(r) for r in reshape.empty_columns(df, ["D01", "D02"]).collect()] == [("D01", 2)]
    assert reshape.select_listed(df, ["user_id"], ["D02"]).columns == ["user_id", "D02"]
    with pytest.raises(ValueError):
        reshape.select_listed(df, ["user_id"], ["D03"])
    assert reshape.select_prefixed(df, ["user_id"], "D").columns == ["user_id", "D01", "D02"]


def test_conform_adds_missing_and_drops_unlisted(spark):
    df = spark.createDataFrame([("k", "p", "a", "b", 1.0, 2.0)],
                               "external_key string, profile_id string, created_at string, last_update string, "
                               "`x:y` double, extra double")
    keys = ["external_key", "profile_id", "created_at", "last_update"]
    out = reshape.conform_to_layout(df, keys + ["x:y", "z:w"], keys)
    assert out.columns == keys + ["x:y", "z:w"]
    assert tuple(out.first()) == ("k", "p", "a", "b", 1.0, None)
