"""The file fetcher, with local file:// URLs (no network needed)."""

from hexfire.sources.fetch import fetch


def test_fetch_copies_reports_and_fetches_each_url_once(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    (src / "focos_mensal_br_202401.csv").write_bytes(b"id,lat,lon\n1,-3.0,-60.0\n")
    good = f"file://{src}/focos_mensal_br_202401.csv"
    missing = f"file://{src}/focos_mensal_br_202402.csv"
    listing = spark.createDataFrame([(good,), (good,), (missing,)], "url string")
    target = str(tmp_path / "out")
    rows = fetch(listing, target).collect()
    assert len(rows) == 3
    ok = [r for r in rows if r["url"] == good]
    assert all(r["file_name"] == "focos_mensal_br_202401.csv" and r["size"] == 24 and r["error"] is None for r in ok)
    bad = [r for r in rows if r["url"] == missing][0]
    assert bad["size"] is None and bad["error"]
    assert (tmp_path / "out" / "focos_mensal_br_202401.csv").read_bytes().startswith(b"id,lat,lon")


def test_files_with_one_name_are_all_kept(spark, tmp_path):
    for folder, text in (("a", "one"), ("b", "second")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "x.csv").write_text(text)
    listing = spark.createDataFrame([(f"file://{tmp_path}/{d}/x.csv",) for d in "ab"], "url string")
    got = {r["file_name"]: r["size"] for r in fetch(listing, str(tmp_path / "new" / "out")).collect()}
    assert got == {"x.csv": 3, "2-x.csv": 6}
    assert sorted(p.name for p in (tmp_path / "new" / "out").iterdir()) == ["2-x.csv", "x.csv"]
