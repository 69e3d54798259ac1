"""Hash keys that name a trip or the content of a row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text forms used inside hashes: timestamps as 'YYYY-MM-DD HH:MM:SS',
# integers as plain digits, decimals with their declared scale.
TIMESTAMP_TEXT_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def timestamp_text(col: Column) -> Column:
    """A zone-free timestamp as 'YYYY-MM-DD HH:MM:SS' text, fractions dropped.

    Cast, not date_format: date_format converts through the session time
    zone and would move clock values that fall in a daylight-saving gap.
    """
    return F.substring(col.cast("timestamp_ntz").cast("string"), 1, TIMESTAMP_TEXT_LENGTH)


def _as_text(col: Column, dtype: T.DataType | None) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_text(col)
    return col.cast("string")


def surrogate_key(df_schema: T.StructType, columns: list[str]) -> Column:
    """Lower-case hex MD5 of the columns' texts joined by '|', NULL as empty text.

    The separator stays even around a NULL part, so (1, NULL) and (NULL, 1)
    give different keys.
    """
    types = {f.name: f.dataType for f in df_schema.fields}
    parts = [F.coalesce(_as_text(F.col(c), types.get(c)), F.lit("")) for c in columns]
    return F.md5(F.concat_ws("|", *parts))


def row_fingerprint(df_schema: T.StructType, columns: list[str]) -> Column:
    """Lower-case hex MD5 of the columns' texts concatenated with no separator.

    NULL values are skipped, so neighbouring values can run together: this is
    the content hash used to spot repeated rows, not a unique key.
    """
    types = {f.name: f.dataType for f in df_schema.fields}
    return F.md5(F.concat_ws("", *[_as_text(F.col(c), types.get(c)) for c in columns]))
