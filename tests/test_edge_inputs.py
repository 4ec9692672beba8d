"""Inputs at the edge of a rule: final line breaks, outer blanks, stored decimals, the date line, lone pairs."""

from decimal import Decimal

from pyspark.sql import functions as F

from reviewhouse import jobs
from reviewhouse.functions.hours import open_minutes
from reviewhouse.functions.text import ascii_digits
from reviewhouse.operators import graph
from reviewhouse.operators.graph import label_propagation
from reviewhouse.plans.nearby import nearest_neighbours
from reviewhouse.session import staged
from reviewhouse.sources import files


def test_a_final_line_break_is_not_part_of_a_number(spark):
    rows = spark.createDataFrame([("12", "9:0-10:0"), ("12\n", "9:0-10:0\n")], "count string, hours string")
    got = rows.select(ascii_digits(F.col("count")), open_minutes(F.col("hours"))).collect()
    assert [tuple(r) for r in got] == [(True, 60), (False, 0)]


def test_csv_keeps_outer_blanks(spark, tmp_path):
    tips = spark.createDataFrame([("b", "u", text, "d", "1") for text in ("  a  ", " ", "x")],
                                 "business_id string, user_id string, text string, date string, compliment_count string")
    files.write_headed_csv(tips, str(tmp_path / "tips"))
    assert sorted(r.text for r in files.read_tip_csv(spark, str(tmp_path / "tips")).collect()) == [" ", "  a  ", "x"]


def test_neighbours_across_the_date_line(spark):
    points = [("east", 0.0, 179.99999), ("west", 0.0, -179.99999)] + [(f"far{i}", 0.0, 170.0 + i / 10) for i in range(8)]
    got = nearest_neighbours(spark.createDataFrame(points, "business_id string, latitude double, longitude double"), k=2)
    assert {r.business_id: r.neighbor_id for r in got.where("rank = 1").collect() if r.business_id in ("east", "west")} == {
        "east": "west", "west": "east"}


def test_linked_users_share_a_community(spark):
    pairs = [("a", "b"), ("c", "d"), *((f"k{i}", f"k{j}") for i in range(5) for j in range(i))]
    got = {r.id: r.community for r in label_propagation(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert got["a"] == got["b"] and got["c"] == got["d"] != got["a"] and len({got[f"k{i}"] for i in range(5)}) == 1


def test_communities_send_numbers_along_links(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(graph, "staged", lambda df, name: sent.append((name, dict(df.dtypes))) or staged(df, name))
    pairs = [("a", "b"), ("b", "c"), ("a", "c"), (None, "c")]
    got = {(r.id, r.community) for r in label_propagation(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert {columns["label"] for name, columns in sent if name == "labels"} == {"bigint"}
    assert {name for name, _ in got} == {"a", "b", "c", None} and len({community for name, community in got if name}) == 1
    assert (None, None) in got



def test_review_text_stays_unread_where_unused(spark, sf001):
    for name in ("business_monthly_rating", "fact_user", "reviews_per_category", "rolling_business_rating"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        schemas = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "ReadSchema:" in line and "review_id" in line]
        assert schemas and not any("text:" in schema for schema in schemas), name
