import os

from estatelab.plans import intake, lines


def _file(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(content)
    return path


def test_types_come_from_all_values(spark, scratch):
    # made-up fields at the edge of each type
    columns = {
        "whole": ["9007199254740993", "-9223372036854775808", "+7", "NA"],
        "too_large": ["9223372036854775808", "1", "2", "3"],
        "number": ["1", " 2.50", ".5e3", ""],
        "stamp": ["2024-02-29T10:00:00.123456Z", "2024-02-29T10:00:00+02:00", "NA", "NA"],
        "local": ["2024-02-29T10:00:00", "NA", "NA", "NA"],
        "no_day": ["2024-02-30T10:00:00Z", "NA", "NA", "NA"],
        "unreadable": ["1", "2", "NaN", "3"],
        "empty": ["", "NA", '""', '"NA"'],
    }
    rows = [",".join(columns), *[",".join(row) for row in zip(*columns.values(), strict=True)]]
    path = _file(scratch, "types.csv", "\n".join(rows) + "\n")
    found = {r["column_name"]: tuple(r)[1:] for r in intake.typed_csv_intake(spark, [path], scratch + "/typed").collect()}
    assert found == {
        "whole": ("integer", 1, 3), "too_large": ("double", 0, 4), "number": ("double", 1, 3), "stamp": ("timestamp", 2, 2),
        "local": ("text", 3, 1), "no_day": ("text", 3, 1), "unreadable": ("text", 0, 4), "empty": ("double", 4, 0),
    }
    typed = spark.read.parquet(scratch + "/typed")
    assert {r["whole"] for r in typed.collect()} == {2**53 + 1, -(2**63), 7, None}


def test_a_table_without_rows_has_columns_without_values(spark, scratch):
    path = _file(scratch, "header.csv", "a,b\n")
    found = intake.typed_csv_intake(spark, [path], scratch + "/typed").collect()
    assert {tuple(r) for r in found} == {("a", "double", 0, 0), ("b", "double", 0, 0)}


def test_text_files_are_counted_and_parsed(spark, scratch):
    # made-up files with all three kinds of line ends
    remarks = _file(scratch, "remarks.txt", "a b a\r\n\nb\n")
    _file(scratch + "/training", "one.csv", "x,y\n1,2\rx,y\r\n3,NA\n")
    _file(scratch + "/training", "two.csv", "p,q,r\n1,2\n1,2,3\n")
    measured = _file(scratch, "m.data", "1,2,3,4,A\n\n1,2,3,4,B\n")
    labels = spark.createDataFrame([("A", 0)], "label_name string, label_id int")
    found = intake.text_file_intake(spark, remarks, scratch + "/training", measured, labels, scratch + "/out").collect()
    assert {tuple(r) for r in found} == {
        ("remarks", "remarks", 3, 5, 0), ("training", "one.csv", 4, 1, 1), ("training", "two.csv", 3, 1, 1),
        ("measurements", "m.data", 3, 1, 1),
    }
    counts = spark.read.parquet(scratch + "/out/word_counts").collect()
    assert {r["word"]: r["n"] for r in counts} == {"a": 2, "b": 2, "": 1}


def test_rejects_are_written_beside_parsed_rows(spark, small_dir, scratch):
    bad = lines.feature_line_rejects(spark, small_dir, scratch + "/lines").count()
    written = spark.read.parquet(scratch + "/lines/classified")
    assert written.where("status != 'ok'").count() == bad > 0
    assert written.where("status = 'ok'").count() == lines.parse_feature_lines(spark, small_dir).count()
