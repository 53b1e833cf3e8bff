"""Column expressions on raw text that several text operations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACES = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character kept."""
    return F.translate(text, UPPER, LOWER)


def text_or_empty(name: str) -> Column:
    """The column as text, empty where it is null."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Words between ASCII white space. Text without a word gives an empty array."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t\n\x0B\f\r]+"))


def id_bucket(name: str, buckets: int) -> Column:
    """crc32 of the id written as text, modulo `buckets`. A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")) % buckets


def pack(rows: DataFrame, **columns: str) -> DataFrame:
    """`rows` with the named columns under new names, and all others in one column `rest`, where no name can clash."""
    others = [name for name in rows.columns if name not in columns.values()]
    rest = F.struct(*(rows[f"`{name}`"] for name in others)) if others else F.lit(0)
    return rows.select(rest.alias("rest"), *(rows[f"`{old}`"].alias(new) for new, old in columns.items()))


def unpack(packed: DataFrame, names: list[str], **columns: str) -> DataFrame:
    """The columns `names` of packed rows, as they were before `pack`."""
    renamed = {old: new for new, old in columns.items()}
    return packed.select(*((F.col(renamed[name]) if name in renamed else F.col("rest")[name]).alias(name) for name in names))
