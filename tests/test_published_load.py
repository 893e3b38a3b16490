"""Loading published monthly files: every month gets its outcome, and reloads leave no stale rows."""

import datetime as dt
from hexfire.operators.published_load import load_published

HEADER = "id,lat,lon,data_hora_gmt,satelite,pais,estado,municipio,pais_id,estado_id,municipio_id,numero_dias_sem_chuva,precipitacao,risco_fogo,bioma,frp"


def month_file(folder, month, biomes, header=HEADER):
    """A file of made-up detections, one for each biome."""
    rows = [f"{month}-{k},-3.5,-60.1,2024-01-05 10:00:00,S1,Brasil,AM,X,33,13,1,3.0,0.1,0.5,{b},1.5" for k, b in enumerate(biomes)]
    path = folder / f"focos_mensal_br_{month}.csv"
    path.write_text("\n".join([header, *rows, ""]), encoding="utf-8")
    return f"file://{path}"


def listing(spark, urls):
    rows = [(u, u.rsplit("/", 1)[-1], dt.datetime(2024, 5, day)) for day, u in enumerate(urls, 1)]
    return spark.createDataFrame(rows, "url string, file_name string, published_at timestamp_ntz")


def outcome(report):
    return {r.month.month: (r.status, r.rows_read, r.rows_loaded) for r in report.collect()}


def test_each_month_has_its_own_outcome(spark, tmp_path):
    old, new, other = (tmp_path / d for d in ("old", "new", "other"))
    for folder in (old, new, other):
        folder.mkdir()
    empty = other / "focos_mensal_br_202405.csv"
    empty.write_text("")
    urls = [
        month_file(old, "202401", ["Amazônia"]),
        month_file(new, "202401", ["Amazônia", "Amazônia", "Cerrado"]),
        f"file://{other}/focos_mensal_br_202402.csv",  # not there
        month_file(other, "202404", ["Cerrado"]),
        f"file://{empty}",
        month_file(other, "202406", [], header="<html>not found</html>"),
        month_file(other, "202408", ["Amazônia"]),
        month_file(other, "202407", ["Amazônia"]) + ".tmp",
    ]
    want = {1: ("loaded", 3, 2), 2: ("failed", 0, 0), 3: ("unlisted", 0, 0), 4: ("loaded", 1, 0), 5: ("failed", 0, 0), 6: ("failed", 0, 0), 7: ("unlisted", 0, 0)}
    for _ in range(2):
        report = load_published(spark, listing(spark, [*urls, urls[1]]), "published", "2024-01", "2024-08")
        assert outcome(report) == want
        assert all(bool(r.error) == (r.status == "failed") for r in report.collect())
        assert sorted(r.id for r in spark.table("published.bronze_shp_queimadas").collect()) == ["202401-0", "202401-1"]
