"""Reference SQL (DuckDB dialect) stating what the relational fire and layer reports return.

Each constant runs over the raw tables registered as views under their own names and
is used by the tests to check the Spark queries of ``fire_reports``.
"""

# bronze fires: files 2024-01..2024-11, study biome by exact text, dry days as BIGINT
BRONZE_FIRES_CTE = r"""
WITH bronze AS (
  SELECT * REPLACE (
           CASE WHEN isnan(numero_dias_sem_chuva) THEN NULL
                ELSE CAST(trunc(numero_dias_sem_chuva) AS BIGINT) END AS numero_dias_sem_chuva)
  FROM fire_detections
  WHERE regexp_extract(source_file, 'focos_mensal_br_(\d{6})\.csv$', 1) BETWEEN '202401' AND '202411'
    AND bioma = 'Amazônia'
)
"""

FIRE_TIME_RANGE_SQL = BRONZE_FIRES_CTE + """
SELECT max(data_hora_gmt) AS max_time, min(data_hora_gmt) AS min_time FROM bronze
"""

FIRES_BY_MUNICIPALITY_MONTH_SQL = BRONZE_FIRES_CTE + """
SELECT municipio_id, CAST(date_trunc('month', data_hora_gmt) AS DATE) AS month,
       count(*) AS fire_count, sum(frp) AS total_frp, max(frp) AS max_frp
FROM bronze GROUP BY 1, 2
"""

FIRE_ROLLUP_STATE_MUNICIPALITY_SQL = BRONZE_FIRES_CTE + """
SELECT CAST(CASE GROUPING(estado_id, municipio_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       estado_id, municipio_id, count(*) AS fire_count, sum(frp) AS total_frp
FROM bronze GROUP BY ROLLUP (estado_id, municipio_id)
"""

TOP_MUNICIPALITIES_BY_FIRE_SQL = BRONZE_FIRES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY fire_count DESC, municipio_id) AS INTEGER) AS rank,
       municipio_id, fire_count
FROM (SELECT municipio_id, count(*) AS fire_count FROM bronze
      WHERE municipio_id IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""

DAILY_FIRE_COUNTS_BY_SATELLITE_SQL = """
SELECT CAST(data_hora_gmt AS DATE) AS day, satelite,
       count(*) AS fire_count, count(DISTINCT id) AS distinct_ids
FROM fire_detections WHERE data_hora_gmt IS NOT NULL GROUP BY 1, 2
"""

FIRE_POINT_FEED_SQL = BRONZE_FIRES_CTE + """
SELECT lat, lon, municipio, frp FROM bronze
"""

SWAPPED_COORDINATE_AUDIT_SQL = """
SELECT id, source_file, lat, lon, lon AS fixed_lat, lat AS fixed_lon
FROM fire_detections
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND NOT (lat BETWEEN -34 AND 6 AND lon BETWEEN -74 AND -34)
  AND (lon BETWEEN -34 AND 6 AND lat BETWEEN -74 AND -34)
"""

FIRE_QUARANTINE_SQL = """
SELECT id, source_file, lat, lon, data_hora_gmt,
       CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN 'missing_coordinate'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'coordinate_out_of_range'
            ELSE 'missing_time' END AS reason
FROM fire_detections
WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
   OR abs(lat) > 90 OR abs(lon) > 180 OR data_hora_gmt IS NULL
"""

FIRE_DEDUP_SQL = """
SELECT id, lat, lon, data_hora_gmt, satelite, pais, estado, municipio, pais_id, estado_id,
       municipio_id, numero_dias_sem_chuva, precipitacao, risco_fogo, bioma, frp, source_file
FROM fire_detections
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC) = 1
"""

LAYER_PREVIEW_SQL = """
SELECT * FROM indigenous_lands ORDER BY gid LIMIT 5
"""

POLYGON_LAYER_FEED_SQL = """
SELECT cod_bioma AS category, geometry FROM biomes
"""

DEFORESTATION_BY_YEAR_STATE_SQL = """
SELECT year, state, count(*) AS patch_count, sum(area_km) AS area_km
FROM (SELECT DISTINCT ON (uid) uid, year, state, area_km FROM deforestation_patches)
GROUP BY 1, 2
"""

# query name -> reference SQL
REPORT_SQL = {
    "fire_time_range": FIRE_TIME_RANGE_SQL,
    "fires_by_municipality_month": FIRES_BY_MUNICIPALITY_MONTH_SQL,
    "fire_rollup_state_municipality": FIRE_ROLLUP_STATE_MUNICIPALITY_SQL,
    "top_municipalities_by_fire": TOP_MUNICIPALITIES_BY_FIRE_SQL,
    "daily_fire_counts_by_satellite": DAILY_FIRE_COUNTS_BY_SATELLITE_SQL,
    "fire_point_feed": FIRE_POINT_FEED_SQL,
    "swapped_coordinate_audit": SWAPPED_COORDINATE_AUDIT_SQL,
    "fire_quarantine": FIRE_QUARANTINE_SQL,
    "fire_dedup": FIRE_DEDUP_SQL,
    "layer_preview": LAYER_PREVIEW_SQL,
    "polygon_layer_feed": POLYGON_LAYER_FEED_SQL,
    "deforestation_by_year_state": DEFORESTATION_BY_YEAR_STATE_SQL,
}
