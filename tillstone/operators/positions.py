"""Filter a Parquet scan by row position without shuffling the remaining rows.

An anti join against many keys shuffles every row with all its columns. Here only keys and positions
are joined, and the result is applied to the scan as a bitmap with one bit per row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillstone.operators.relational import with_columns, aggregate_by
from tillstone.sources.scratch import materialize_with_metrics

POSITION_COLUMNS = ("_file", "_row")
# Each bitmap block covers 4,096 rows in under 1 KB. Above this limit, no broadcast hint is used.
MAX_BROADCAST_BLOCKS = 65_536

_BLOCK = "_row DIV 4096"
_WORD = "int(_row DIV 64 % 64)"
_BIT = "shiftleft(1L, int(_row % 64))"


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` reads directly from files and therefore exposes row positions."""
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True


def with_positions(scan: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS``: a hash of the file path and the row index within that file."""
    return with_columns(
        scan, _file="xxhash64(_metadata.file_path)", _row="_metadata.row_index"
    )


def exclude_positions(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``POSITION_COLUMNS`` match ``excluded``, which is evaluated once, eagerly."""
    bits = with_columns(excluded, _block=_BLOCK, word=_WORD)
    words = aggregate_by(bits, "_file", "_block", "word", bits=f"bit_or({_BIT})")
    bitmap_expr = "map_from_entries(collect_list(struct(word, bits)))"
    blocks, metrics = materialize_with_metrics(
        aggregate_by(words, "_file", "_block", _gone=bitmap_expr), blocks="count(*)"
    )
    if not metrics["blocks"]:
        return df.drop(*POSITION_COLUMNS)
    if metrics["blocks"] <= MAX_BROADCAST_BLOCKS:
        blocks = broadcast(blocks)
    joined = with_columns(df, _block=_BLOCK).join(blocks, ["_file", "_block"], "left")
    filtered = joined.filter(
        f"(coalesce(try_element_at(_gone, {_WORD}), 0) & {_BIT}) = 0"
    )
    return filtered.drop(*POSITION_COLUMNS, "_block", "_gone")
