"""The structure of fetched records: which elements and attributes occur, how often, and since when.

A new path, or one that is no longer seen, shows that the supplier changed the format.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.session import ship_package

_COUNTS = "path string, n_records bigint, n_occurrences bigint, max_siblings bigint, n_mixed bigint, first_seen bigint, last_seen bigint"


def record_paths(record: str) -> dict[str, list[int]] | None:
    """Occurrences, most siblings and mixed occurrences of every path in one record; None if it isn't well-formed."""
    found: dict[str, list[int]] = {}
    open_elements: list[tuple[str, dict[str, int], list[bool]]] = []  # path, children by name, has text

    def start(tag: str, attributes: dict[str, str]) -> None:
        path, siblings = tag, 1
        if open_elements:
            above, children, _ = open_elements[-1]
            path = f"{above}/{tag}"
            siblings = children[tag] = children.get(tag, 0) + 1
        counts = found.setdefault(path, [0, 0, 0])
        counts[0] += 1
        counts[1] = max(counts[1], siblings)
        for name in attributes:
            found.setdefault(f"{path}/@{name}", [0, 1, 0])[0] += 1
        open_elements.append((path, {}, [False]))

    def text(piece: str) -> None:
        if not piece.isspace():
            open_elements[-1][2][0] = True

    def end(_: str) -> None:
        path, children, has_text = open_elements.pop()
        found[path][2] += bool(children) and has_text[0]

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.CharacterDataHandler, parser.EndElementHandler = start, text, end
    try:
        parser.Parse(record, True)
    except expat.ExpatError:
        return None
    return found


def profile_record_structure(records: DataFrame, held: int = 100_000) -> DataFrame:
    """One row per path in ``records`` (``fetched_at, record``): counts, most siblings, and first and last fetch time.

    A path names an element from the record down (``A/B``) or an attribute
    (``A/B/@name``). Each task adds up its own records and passes its counts on
    whenever it holds ``held`` paths. Records that aren't well-formed don't count.
    """
    def rows(totals: dict[str, list]) -> pa.RecordBatch:
        columns = list(zip(*([path, *counts] for path, counts in totals.items()), strict=True)) or [()] * 7
        names = ("path", "n_records", "n_occurrences", "max_siblings", "n_mixed", "first_seen", "last_seen")
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list] = {}
        for batch in batches:
            for seen, record in zip(batch.column(0), batch.column(1), strict=True):
                at = seen.as_py()
                for path, (n, siblings, mixed) in (record_paths(record.as_py()) or {}).items():
                    total = totals.setdefault(path, [0, 0, 0, 0, None, None])
                    total[0] += 1
                    total[1] += n
                    total[2] = max(total[2], siblings)
                    total[3] += mixed
                    if at is not None:
                        total[4] = at if total[4] is None else min(total[4], at)
                        total[5] = at if total[5] is None else max(total[5], at)
            if len(totals) >= held:
                yield rows(totals)
                totals = {}
        yield rows(totals)

    ship_package(records.sparkSession)
    whole = records.filter("record is not null").select(F.unix_micros("fetched_at").alias("at"), "record")
    sums = [F.sum(c).alias(c) for c in ("n_records", "n_occurrences")]
    return whole.mapInArrow(count, _COUNTS).groupBy("path").agg(
        *sums, F.max("max_siblings").alias("max_siblings"), F.sum("n_mixed").alias("n_mixed"),
        F.timestamp_micros(F.min("first_seen")).alias("first_seen"), F.timestamp_micros(F.max("last_seen")).alias("last_seen"),
    )
