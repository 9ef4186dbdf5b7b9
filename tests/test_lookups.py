import json
from datetime import date

from pyspark.sql import functions as F
from tessera.operators.registry import company_officers, company_profile, normalize_company_number
from tessera.operators.tools import validate_calls

CALLS = "call_id bigint, tool string, arguments string"


def test_company_number_normalisation(spark):
    df = spark.createDataFrame([("1",), (" 00000001 ",), ("sc000006",), ("123456789",)], "n string")
    got = [r[0] for r in df.select(normalize_company_number(F.col("n"))).collect()]
    assert got == ["00000001", "00000001", "SC000006", "123456789"]


def test_officer_paging(spark):
    companies = spark.createDataFrame([("00000001", "ACME LTD")], "company_number string, title string")
    officers = spark.createDataFrame(
        [(i, "00000001", f"P{i}", "director", date(2000 + i % 20, 1, 1), None) for i in range(43)]
        + [(0, "00000001", "P0", "director", date(2000, 1, 1), None)],
        "officer_id bigint, company_number string, name string, officer_role string, appointed_on date, resigned_on date")
    calls = spark.createDataFrame([
        (1, "get_company_officers", '{"company_number": "1", "start_index": 35}'),
        (2, "get_company_officers", '{"company_number": "00000002"}'),
        (3, "get_company_officers", '{"company_number": "1", "start_index": 100}'),
    ], CALLS)
    rows = company_officers(validate_calls(calls), companies, officers).collect()
    page = [r for r in rows if r.call_id == 1]
    assert len(page) == 8 and {r.total_results for r in page} == {43}
    assert [r.position for r in sorted(page, key=lambda r: r.position)] == list(range(36, 44))
    assert [r.error for r in rows if r.call_id == 2] == ["HTTP 404"]
    empty = [r for r in rows if r.call_id == 3]
    assert len(empty) == 1 and empty[0].position is None and empty[0].total_results == 43


def test_profile_not_found(spark):
    companies = spark.createDataFrame([("00000001", "ACME LTD")], "company_number string, title string")
    for c in ["company_status", "company_type", "date_of_creation", "date_of_cessation", "address_snippet"]:
        companies = companies.withColumn(c, F.lit(None).cast("string"))
    companies = companies.withColumn("registered_office", F.lit(None).cast(
        "struct<address_line_1:string,locality:string,postal_code:string,country:string>")) \
        .withColumn("sic_codes", F.lit(None).cast("array<string>"))
    calls = spark.createDataFrame([(1, "get_company_profile", '{"company_number": " 1"}'),
                                   (2, "get_company_profile", '{"company_number": "9"}')], CALLS)
    got = {r.call_id: (r.company_number, r.title, r.error) for r in company_profile(validate_calls(calls), companies).collect()}
    assert got == {1: ("00000001", "ACME LTD", None), 2: ("00000009", None, "HTTP 404")}


def test_positions_within_a_hot_group_match_a_window(spark):
    from pyspark.sql import Window

    from tessera.operators.ranking import positions_within_groups

    df = spark.range(1_000_000, numPartitions=16).select(
        F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("c"), F.col("id") % 7)).alias("g"),
        "id", (F.xxhash64("id") % 11).alias("d"))
    order = [F.col("d").desc(), F.col("id")]
    got = positions_within_groups(df, "g", order)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.count() == 1_000_000
    assert got.exceptAll(want).isEmpty()
