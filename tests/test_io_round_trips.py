"""Round trips through the file formats, on rows the test builds (made up for
the test, including deliberately broken JSON lines)."""

import os
import tempfile

from reviewhouse import schemas
from reviewhouse.plans import quality
from reviewhouse.sources import files

HOURS = ("8:0-22:0", None, "8:0-22:0", "8:0-22:0", "8:0-23:0", "9:0-23:0", "0:0-0:0")


def test_json_lines_keep_good_rows_and_set_broken_lines_aside(spark):
    root = tempfile.mkdtemp(prefix="json-")
    rows = [("b1", "Café \"Ü\"", None, "Town", "ST", "", 1.5, -2.5, 4.0, 3, 1, "Pizza, Bars", HOURS),
            ("b2", None, "2 Road", None, None, None, None, None, None, None, None, None, None)]
    files.write_json_lines(spark.createDataFrame(rows, schemas.BUSINESS), os.path.join(root, "good"))
    broken = ['{"business_id": "x1", "name": "unterminated', "not json at all"]
    with open(os.path.join(root, "broken.json"), "w") as out:
        out.write("\n".join(broken) + "\n")
    good, rejected = files.read_business_json(spark, os.path.join(root, "*"))
    assert sorted(good.collect(), key=repr) == sorted(spark.createDataFrame(rows, schemas.BUSINESS).collect(), key=repr)
    assert sorted(r.line for r in rejected.collect()) == sorted(broken)


def test_csv_keeps_quotes_newlines_nulls_and_empty_strings(spark):
    path = tempfile.mkdtemp(prefix="csv-")
    rows = [("b1", "u1", 'said "hi", then\nleft', "2019-01-01 10:00:00", "1"),
            ("b2", "u2", None, "", None),
            ("b3", "u3", "", "n/a", "0")]
    tips = spark.createDataFrame(rows, schemas.TIP)
    files.write_headed_csv(tips.select(*[tips[c].alias(c.upper()) for c in schemas.TIP.fieldNames()]), path)
    back = files.read_tip_csv(spark, path)
    assert back.columns == schemas.TIP.fieldNames()
    assert sorted(back.collect(), key=repr) == sorted(spark.createDataFrame(rows, schemas.TIP).collect(), key=repr)


def test_malformed_listings_are_set_aside_as_they_stand(spark, tmp_path):
    # Lines made up for this test, two of them broken on purpose.
    broken = ['{"business_id": "b2", "name": "Unclosed', "no json at all"]
    (tmp_path / "in.json").write_text("\n".join(['{"business_id": "b1", "stars": 4.5}', *broken]))
    rows = files.load_business_json(spark, str(tmp_path / "in.json"), str(tmp_path / "aside"))
    assert [(r.business_id, r.stars) for r in rows.collect()] == [("b1", 4.5)]
    assert sorted(r.line for r in spark.read.parquet(str(tmp_path / "aside")).collect()) == sorted(broken)


def test_split_tips_stores_every_tip_on_one_side(spark, tmp_path):
    # Tips made up for this test, two of them broken on purpose.
    rows = [("b1", "u1", "fine", "2019-01-01 10:00:00", "1"), ("b1", "u2", "no date", "soon", "1"),
            ("b1", "u3", "no count", "2019-01-01 10:00:00", "12\n")]
    quality.split_tips(spark.createDataFrame(rows, schemas.TIP), str(tmp_path / "good"), str(tmp_path / "aside"))
    good = spark.read.parquet(str(tmp_path / "good"))
    assert [r.text for r in good.collect()] == ["fine"] and dict(good.dtypes)["date"] != "string"
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert {(r.text, r.reason) for r in aside} == {("no date", "bad_date"), ("no count", "bad_compliment_count")}
