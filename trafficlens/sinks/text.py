"""Delimited text output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tsv_line(df: DataFrame, null_as: str = "", beside: tuple[str, ...] = ()) -> DataFrame:
    """One ``value`` column: the row's fields joined by tabs, NULL written as ``null_as``.

    Columns named in ``beside`` stay columns of their own.
    """
    return df.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit(null_as))
                                         for c in df.columns if c not in beside]).alias("value"), *beside)


def write_tsv(df: DataFrame, out_dir: str, mode: str = "errorifexists",
              folders_by: tuple[str, ...] = ()) -> None:
    """Write rows as tab-separated text files: no header, no quoting. An existing
    ``out_dir`` is an error unless another ``mode`` (such as overwrite) is given.
    ``folders_by`` columns name the folders that the rows go to."""
    tsv_line(df, beside=folders_by).write.mode(mode).partitionBy(*folders_by).text(out_dir)
