"""Catalogue link extraction, the per-session timing CSV and report folders, on inputs built here."""

import datetime


from staylens.plans import catalogue, timing
from staylens.sources.sinks import write_report_lines

# Made-up catalogue pages for the test.
ROW = '<tr class="archived"><td><a href="{}">file</a></td></tr>'
PAGE = (
    "<h2>Menu</h2>"
    '<div class="contentContainer"><p>intro</p>'
    "<h2>Alpha</h2><table><tr><td>current</td></tr></table>"
    "<h2>Beta</h2><table>" + ROW.format("http://x.example.com/beta/listings.csv") + "</table>"
    "<h2>Gamma</h2><table>"
    + ROW.format("http://x.example.com/gamma/listings.compact.csv")
    + ROW.format("http://x.example.com/gamma/calendar.csv")
    + ROW.format("http://x.example.org/gamma/reviews.csv")
    + "</table></div>"
)


def _pages(spark):
    t = datetime.datetime(2019, 12, 1)
    return spark.createDataFrame(
        [(1, "http://cat/", t, PAGE), (2, "http://cat/", t + datetime.timedelta(days=1), PAGE), (3, "http://cat/", t, "<h1>error</h1>")],
        "page_id bigint, url string, fetched_at timestamp, html string",
    )


def test_links_per_section(spark):
    links = {(r.page_id, r.section_no, r.kind): r for r in catalogue.catalogue_download_links(_pages(spark)).collect()}
    assert {k for k in links if k[0] == 1} == {(1, 2, "listings"), (1, 3, "listings"), (1, 3, "reviews")}
    assert not [k for k in links if k[0] == 3]
    gamma = links[(1, 3, "listings")]
    assert gamma.city == "Gamma" and gamma.path == "./csv_files/gamma/listings"
    assert links[(1, 3, "reviews")].path is None
    assert links[(1, 2, "listings")].path == "./csv_files/beta/listings.csv"


def test_sections_with_links(spark):
    rows = {r.page_id: r for r in catalogue.catalogue_sections_with_links(_pages(spark)).collect()}
    assert (rows[1].has_container, rows[1].n_sections, rows[1].n_with_links) == (True, 3, 2)
    assert (rows[3].has_container, rows[3].n_sections, rows[3].n_with_links) == (False, 0, 0)


def test_download_plan_first_seen(spark):
    plan = {r.url: r for r in catalogue.download_plan(_pages(spark)).collect()}
    assert dict(catalogue.download_plan(_pages(spark)).dtypes)["first_seen"] == "timestamp"
    beta = plan["http://x.example.com/beta/listings.csv"]
    assert beta.n_pages == 2 and beta.first_seen == datetime.datetime(2019, 12, 1) and beta.kind == "listings"


def test_timing_csv_replaces_only_its_session(spark, tmp_path):
    # Made-up benchmark rows for the test.
    first = spark.createDataFrame(
        [(1, "Query 1", 10.0, "east"), (2, "Query 1", 20.0, "east")],
        "session_id bigint, query string, benchmark_milliseconds double, cloud_platform string",
    )
    again = spark.createDataFrame([(2, "Query 2", 30.0, "west")], first.schema)
    path = str(tmp_path / "report")
    timing.write_timing_report(first, path)
    timing.write_timing_report(again, path)
    back = spark.read.csv(path, header=True)
    assert back.columns == ["query", "benchmark_milliseconds", "cloud_platform", "session_id"]
    assert sorted((r.session_id, r.query) for r in back.collect()) == [(1, "Query 1"), (2, "Query 2")]


def test_report_lines_folder_per_platform_and_query(spark, tmp_path):
    lines = spark.createDataFrame(
        [("spark", "Query 7", 1, "[1]\tx"), ("spark", "Query 7", 0, "head"), ("spark", "Query 1", 1, "n")],
        "platform string, query string, line_no long, line string",
    )
    path = tmp_path / "lines"
    write_report_lines(lines, str(path))
    text = sorted(p.read_text() for p in (path / "platform=spark" / "query=Query 7").glob("part-*.txt"))
    assert "".join(text) == "head\n[1]\tx\n"
    assert (path / "platform=spark" / "query=Query 1").is_dir()
