import pytest

from estatelab.sources import lines as L

HEADER = "a,b,c"


def _lines(spark, values):
    rows = [(i + 1, "f.csv", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no int, value string")


def test_feature_lines_are_parsed_or_rejected_once(spark):
    values = [HEADER, "1,2,3", "1, 2 ,3\r", "", "NA,1,2", "1,2", "1,2,3,4", HEADER, HEADER + "\r", "1,#VALUE!,2", " .5,1e2,-3 "]
    lines = _lines(spark, values)
    classified = L.classify_feature_lines(lines, L.first_line(lines))
    got = {r["line_id"]: (r["status"], r["field"], r["features"], r["label"]) for r in classified.collect()}
    assert 1 not in got and 8 not in got
    assert got[2] == ("ok", None, [1.0, 2.0], 3.0)
    assert got[3] == ("ok", None, [1.0, 2.0], 3.0)
    assert got[4][0] == "field_count" and got[6][0] == "field_count" and got[7][0] == "field_count"
    assert got[5][:2] == ("not_a_number", 1)
    assert got[9][:2] == ("not_a_number", 1)
    assert got[10][:2] == ("not_a_number", 2)
    assert got[11] == ("ok", None, [0.5, 100.0], -3.0)
    kept = L.drop_header_lines(lines).select("line_id").collect()
    assert sorted(r[0] for r in kept) == [2, 3, 4, 5, 6, 7, 9, 10, 11]


def test_line_breaks_inside_a_field_are_no_part_of_a_number(spark):
    # made-up lines with stray line breaks
    lines = _lines(spark, [HEADER, "12\r,2,3", "12\n,2,3", "12 \r,2,3", "\t12 ,2,3"])
    got = {r["line_id"]: r["status"] for r in L.classify_feature_lines(lines, HEADER).collect()}
    assert got == {2: "not_a_number", 3: "not_a_number", 4: "not_a_number", 5: "ok"}


def test_strict_mode_fails_on_a_bad_line(spark):
    classified = L.classify_feature_lines(_lines(spark, [HEADER, "1,2,3", "1,x,3"]), HEADER)
    with pytest.raises(L.MalformedLinesError):
        L.require_no_rejects(classified, "lines")


def test_flower_lines_use_the_dictionary(spark):
    # made-up measurement lines, some deliberately broken
    values = ["11.7,8.3,20.9,13.4,Flos-albus", "", "30.2,9.8,17.6,40.1,flos-albus", "12.5,?,33.3,21.8,Flos-ruber",
              "19.4,27.7,10.6,Flos-ruber", "44.9,15.2,38.8,29.3,Flos-caeruleus ", "25.6,31.9,14.7,18.2,Flos-caeruleus"]
    labels = spark.createDataFrame([("Flos-albus", 0), ("Flos-ruber", 1), ("Flos-caeruleus", 2)], "label_name string, label_id int")
    classified = L.classify_flower_lines(_lines(spark, values), labels)
    got = {r["line_id"]: (r["status"], r["field"], r["label_id"]) for r in classified.collect()}
    assert 2 not in got
    assert got[1] == ("ok", None, 0) and got[7] == ("ok", None, 2)
    assert got[3] == ("unknown_class", 5, None) and got[6] == ("unknown_class", 5, None)
    assert got[4] == ("not_a_number", 2, None)
    assert got[5] == ("field_count", None, None)
    assert L.rejects(classified).count() == 4
