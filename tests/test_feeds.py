"""Loading raw feed files; all records here are made up, some deliberately broken."""

from sigmill.sources.feeds import load_feed_folder

HEADER = "change,currency,filingDate,id,isDerivative,name,share,source,symbol,transactionCode,transactionDate,transactionPrice"


def test_text_survives_and_bad_records_are_set_aside(spark, tmp_path):
    feeds = tmp_path / "feeds"
    feeds.mkdir()
    (feeds / "AAA.csv").write_text("\n".join([
        HEADER, '5,,2024-01-02,,true," Éva, ""the"" first\nline ",7,sec,AAA,57,2024-01-01,1.5',
        "5,,2025-02-30,x,true,B,7,sec,AAA,S,2024-01-01,1.5", "5,,,x,true,B,7,sec,AAA,S,2024-01-01,1.5",
        "5,,2024-01-02,x,true,B,7,sec,,S,2024-01-01,1.5"]) + "\n", encoding="utf-8")
    (feeds / "AAA_RCMD.json").write_text('[{"symbol": "AAA", "date": "2024-02-01", "analystRatingsbuy": 3}]')
    (feeds / "AAA_EST.json").write_text('[{"symbol": "AAA", "date": "soon"}]')
    (feeds / "AAA_INCOME_STATEMENT.json").write_text(
        '[{"symbol": "AAA", "date": "2024-01-31", "fillingDate": "2024-02-30", "cik": "0000000001", "link": "",'
        ' "acceptedDate": "2024-02-01 10:11:12", "revenue": 9}]')
    load = load_feed_folder(spark, str(feeds), str(tmp_path / "loads"))
    read = lambda table: spark.read.parquet(f"{load}/{table}").collect()
    trade, = read("insider_trades")
    assert (trade["name"], trade["transactionCode"], trade["id"], trade["row_id"]) == (' Éva, "the" first\nline ', "57", None, 1)
    statement, = read("income_statements")
    assert (statement["cik"], statement["link"], statement["fillingDate"]) == ("0000000001", "", None)
    assert statement["acceptedDate"].isoformat() == "2024-02-01T10:11:12"
    report = {(r["feed"], r["symbol"]): r for r in read("report")}
    assert [report[k]["n_rejected"] for k in (("insider", "AAA"), ("insider", None), ("estimate", "AAA"))] == [2, 1, 1]
    assert report["insider", "AAA"]["n_nulls"] == 2 and report["rating", "AAA"]["n_nulls"] == 4
    assert len(read("rejected")) == 4

    (feeds / "AAA_EST.json").write_text('[{"symbol": "AAA", "date": "2024-12-31"}]')
    later = load_feed_folder(spark, str(feeds), str(tmp_path / "loads"))
    assert later != load and spark.read.parquet(f"{later}/analyst_estimates").count() == 1
    assert load_feed_folder(spark, str(feeds), str(tmp_path / "loads")) == later
