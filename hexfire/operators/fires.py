"""Bronze fire rules: which raw detections are loaded and how they are typed.

Bronze fires are the rows of the monthly files in a month range whose ``bioma`` is
exactly the study biome (binary comparison, so other spellings and nulls are dropped),
with days without rain cast to BIGINT (truncated toward zero, NaN gives null, the
missing-value marker -999 is kept).  Repeated rows and ids are kept.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STUDY_BIOME = "Amazônia"
FILE_PATTERN = "focos_mensal_br_{:04d}{:02d}.csv"

FIRE_COLUMNS = [
    "id", "lat", "lon", "data_hora_gmt", "satelite", "pais", "estado", "municipio",
    "pais_id", "estado_id", "municipio_id", "numero_dias_sem_chuva", "precipitacao",
    "risco_fogo", "bioma", "frp", "source_file",
]


def parse_month(month: str | dt.date) -> dt.date:
    if isinstance(month, dt.date):
        return month.replace(day=1)
    y, m = str(month)[:7].split("-")
    return dt.date(int(y), int(m), 1)


def months(first: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Calendar months from ``first`` up to ``end`` exclusive (may cross years)."""
    cur, stop = parse_month(first), parse_month(end)
    out = []
    while cur < stop:
        out.append(cur)
        cur = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def month_file_names(first: str | dt.date, end: str | dt.date) -> list[str]:
    return [FILE_PATTERN.format(m.year, m.month) for m in months(first, end)]


def dry_days_bigint(c: Column) -> Column:
    """Days without rain as BIGINT: truncated toward zero, NaN or null gives null."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(None).cast("bigint")).otherwise(d.cast("bigint"))


def bronze_fires(
    raw: DataFrame,
    first_month: str = "2024-01",
    end_month: str = "2024-12",
    biome: str = STUDY_BIOME,
) -> DataFrame:
    """Bronze fires from raw detections: file months in range, study biome, typed dry days.

    The file filter is an IN list on ``source_file`` and the biome an equality, so both
    reach the Parquet scan as pushed filters.
    """
    files = month_file_names(first_month, end_month)
    return raw.where(F.col("source_file").isin(files) & (F.col("bioma") == F.lit(biome))).withColumn(
        "numero_dias_sem_chuva", dry_days_bigint(F.col("numero_dias_sem_chuva"))
    )


def month_of(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a DATE."""
    return F.trunc(ts.cast("date"), "month")


# Accented Latin letters and their plain forms, for name matching.
_ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñýÿÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝ"
_PLAIN = "aaaaaaeeeeiiiiooooouuuucnyyAAAAAAEEEEIIIIOOOOOUUUUCNY"


def plain_name(c: Column) -> Column:
    """Trimmed, accent-free, lower-case text, equal for precomposed and decomposed forms.

    Combining marks (decomposed accents) are removed and precomposed accented letters
    are mapped to their base letter, which is what Unicode normalisation followed by
    accent removal gives for Portuguese names.
    """
    no_marks = F.regexp_replace(c, r"\p{M}", "")
    return F.lower(F.trim(F.translate(no_marks, _ACCENTED, _PLAIN)))


def plain_name_py(text: str | None) -> str | None:
    """Python twin of :func:`plain_name`, for tests and small lookups."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.strip().lower()
