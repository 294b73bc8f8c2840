"""The records of CSV files with line breaks inside fields, read by many tasks.

A line break ends a record unless it stands inside quotes, which only the text before it
can tell. So every part of a file first says how it ends in both cases, beginning inside
quotes or not. From that follows how each part really begins, and where its records end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

#: What ends each record handed out, as line feeds may stand in it; `from_csv` takes it as a line's end.
RECORD_END = "\uffff"


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends inside a quoted field, if it begins inside one or with a new record.

    Only a quote that begins a field opens it. One that is not doubled closes it, and what
    then follows up to the next comma is plain text.
    """
    at = 0
    while True:
        if not inside:
            if not line.startswith('"', at):
                at = line.find(',"', at) + 1
                if not at:
                    return False
            at += 1
        at = line.find('"', at)
        while at >= 0 and line.startswith('""', at):
            at = line.find('"', at + 2)
        if at < 0:
            return True
        at = line.find(",", at) + 1
        if not at:
            return False
        inside = False


def _parts(rows: Iterable) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The parts of files that a task reads, as ((file, position), lines)."""
    for part, found in groupby(rows, key=lambda r: (r[1], r[2])):
        yield part, (r[0] for r in found)


def _outcome(rows: Iterable) -> Iterator[tuple]:
    """Per part: how it ends if it begins outside and inside quotes, and where its first line has a carriage return.

    That is counted from the line's end; 0 stands for none.
    """
    for part, lines in _parts(rows):
        after, first = [False, True], None
        for line in lines:
            if first is None:
                first = line.find("\r") - len(line) if "\r" in line else 0
            if '"' in line:
                after = [ends_inside(line, a) for a in after]
        yield part, after, first


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Every record (column `record`) of the CSV files at `path` but their headers.

    A record that goes on in the next part of its file is completed from there. Where the
    first line ends in a carriage return and a line feed, all such ends become line feeds.
    A last record whose quotes are never closed has no RECORD_END. None if a file's lines
    end in carriage returns alone, as it cannot be read in parts.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", "_metadata.file_path", "_metadata.file_block_start").rdd
    parts = sorted(lines.mapPartitions(_outcome).collect())
    returns = {file: first for (file, start), _, first in parts if start == 0}
    if any(first < -1 for first in returns.values()):
        return None
    cuts = {file: "\r" if first else "" for file, first in returns.items()}
    begins, inside = {}, False
    for (file, start), after, _ in parts:
        inside = inside and start > 0
        begins[file, start] = inside
        inside = after[inside]

    def rest(rows: Iterable) -> Iterator[tuple]:
        """The end of the record that a part begins within, and whether it ends there."""
        for part, found in _parts(rows):
            if begins[part]:
                taken, inside, cut = [], True, cuts[part[0]]
                while inside and (line := next(found, None)) is not None:
                    taken.append(line.removesuffix(cut))
                    inside = ends_inside(line, True)
                yield part, "\n".join(taken), inside

    rests = {part: (text, more) for part, text, more in lines.mapPartitions(rest).collect()} if any(begins.values()) else {}
    following = dict(zip([part for part, *_ in parts], [part for part, *_ in parts[1:]]))

    def complete(rows: Iterable) -> Iterator[tuple[str]]:
        for part, found in _parts(rows):
            inside = begun_before = begins[part]
            header, cut, taken = part[1] == 0, cuts[part[0]], []
            for line in found:
                inside = ends_inside(line, inside) if '"' in line else inside
                if not begun_before:
                    taken.append(line.removesuffix(cut))
                if inside:
                    continue
                record = "\n".join(taken)
                if record and not header:
                    yield (record + RECORD_END,)
                header, begun_before, taken = header and not record, False, []
            if taken and not header:
                more = True
                while more and (part := following.get(part)) in rests:
                    text, more = rests[part]
                    taken.append(text)
                yield ("\n".join(taken) + ("" if more else RECORD_END),)

    return spark.createDataFrame(lines.mapPartitions(complete), "record string", verifySchema=False)
