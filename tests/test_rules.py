"""Threat levels, weapon test, source classes and labels."""

from pyspark.sql import functions as F

from sentryline.functions import rules


def test_threat_levels(spark):
    df = spark.createDataFrame([(0,), (1,), (3,), (4,)], "n long")
    got = {r["n"]: r["t"] for r in df.select("n", rules.threat_level(F.col("n")).alias("t")).collect()}
    assert got == {0: "🟢 LOW", 1: "🟡 MODERATE", 3: "🟡 MODERATE", 4: "🔴 CRITICAL"}


def test_critical_weapon(spark):
    weapons = ["Firearm", "pocket KNIFE", "Explosives", "Improvised firearm", "knife ",
               "Kniфe", "Kitchen knife", "None", None, "", "Blunt Object"]
    df = spark.createDataFrame([(w,) for w in weapons], "w string")
    got = [r["c"] for r in df.select(rules.is_critical_weapon(F.col("w")).alias("c")).collect()]
    assert got == [True, True, True, True, True, False, True, False, False, False, False]


def test_source_classes(spark):
    ids = ["CCTV_CAM_04", "POLICE_RADIO_DISPATCH", "DRONE_SURVEILLANCE", "CITIZEN_SOS_APP",
           "HELPLINE_CALL_100", "POLICE_CCTV", "DRONE_SOS", "cctv_1", None]
    df = spark.createDataFrame([(i,) for i in ids], "s string")
    s = F.col("s")
    got = [tuple(r) for r in df.select(rules.source_class(s), rules.marker_color(s),
                                       rules.marker_icon(s)).collect()]
    assert got == [("cctv", "blue", "camera"), ("police", "darkblue", "shield"),
                   ("drone", "green", "plane"), ("sos", "red", "exclamation-triangle"),
                   ("other", "gray", "info-sign"), ("cctv", "blue", "camera"),
                   ("drone", "green", "plane"), ("other", "gray", "info-sign"),
                   ("other", "gray", "info-sign")]


def test_labels_show_missing_values(spark):
    df = spark.createDataFrame([("Pune ", None, "X")], "city string, description string, src string")
    r = df.select(rules.tooltip(F.col("city"), F.col("description")).alias("t"),
                  rules.log_line(F.col("src"), F.col("city"), F.col("description")).alias("l")).first()
    assert r["t"] == "City: Pune  | Crime: nan"
    assert r["l"] == "[SOURCE: X] Pune  | nan"
