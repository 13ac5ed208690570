"""Helpers shared by the text-preparation operators.

A word is a run of characters other than the space and the ASCII control
whitespace (tab to carriage return). ``bytes.split()`` cuts UTF-8 text at
exactly those characters, and ``bytes.lower()`` changes A-Z only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; none for a null text."""
    return text.encode().split() if text else []


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased."""
    return text.encode().lower().split() if text else []


def id_fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, from the CRC-32 of its ID as text (null for a null ID)."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, or a variant of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    return base if base.lower() not in taken else f"{base}_{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Later steps then start from a plain scan: nothing is computed twice, and
    a lost executor costs one re-read instead of the steps before.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task holds few texts as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
