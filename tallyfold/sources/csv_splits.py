"""CSV record boundary detection for file splits that may start inside a quoted cell.

This runs on executors, on Arrow batches of (file, split, line). Spark parses the records afterwards.
"""

import csv
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROBE_SCHEMA = "file bigint, split bigint, first_line binary, starts_inside boolean, ends_inside boolean, head binary, tail binary"
PLAN_SCHEMA = "file bigint, split bigint, header binary, has_header boolean, starts_inside boolean, crossing binary, fault string"
RECORD_SCHEMA = "layout bigint, record string, bare_cells int"

# A quote opens a quoted cell only as the cell's first character. Anywhere else outside a quoted cell it is a literal.
_QUOTED_TEXT = r'(?:[^"]|"")*'
_PLAIN_TEXT = r'(?:[^",\r\n][^,\r\n]*)?'
_UP_TO_OPEN_QUOTE = rf'(?:(?:"{_QUOTED_TEXT}")?{_PLAIN_TEXT}[,\r\n])*"'
# Patterns matching lines that end inside a quoted cell, keyed by whether the line starts inside one.
_ENDS_INSIDE_QUOTES = {
    False: rf"\A{_UP_TO_OPEN_QUOTE}{_QUOTED_TEXT}\z",
    True: rf'\A(?:{_QUOTED_TEXT}"{_PLAIN_TEXT}[,\r\n]{_UP_TO_OPEN_QUOTE})?{_QUOTED_TEXT}\z',
}
_CELL = rf'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_REGULAR_RECORD = rf"\A{_CELL}(?:,{_CELL})*\z"
_SIMPLE_CELL = r'(?:"[^",]*"|[^",\r\n]*)'
_SIMPLE_RECORD = rf"\A{_SIMPLE_CELL}(?:,{_SIMPLE_CELL})*\z"
_CELL_PARTS = re.compile(rf'(?<![^,])(?:"({_QUOTED_TEXT})")?([^,]*)')
_FIRST_LINE = re.compile(rb"[^\r\n]+")


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be parsed unambiguously."""


def parse_header(header: bytes | None) -> list[str]:
    """Return the column names in a header line, or an empty list if there is no header."""
    return next(csv.reader([bytes(header).decode(errors="replace")])) if header else []


class SplitReader:
    """Executor-side steps for reading CSV lines delimited by `separator`. No record may exceed `max_record_bytes`."""

    def __init__(self, separator: bytes, max_record_bytes: int):
        self.separator = separator
        self.max_record_bytes = max_record_bytes
        self.too_long = f"has a record of more than {max_record_bytes} bytes, perhaps for want of a closing quote"

    def probe(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each split's ending quote state and partial records, for both possible starting states."""
        for (file_id, split_offset), chunks in _group_by_split(batches):
            splitters, first_line = [
                _RecordSplitter(self, False),
                _RecordSplitter(self, True),
            ], None
            for chunk in chunks:
                lines = _Lines(chunk["line"], self.separator)
                first_line = (
                    first_line or (match := _FIRST_LINE.search(lines.text)) and match[0]
                )
                for splitter in splitters:
                    splitter.feed(lines)
            yield pa.record_batch(
                {
                    "file": [file_id] * 2,
                    "split": [split_offset] * 2,
                    "first_line": pa.array(
                        [first_line and first_line[: self.max_record_bytes]] * 2,
                        pa.binary(),
                    ),
                    "starts_inside": [False, True],
                    "ends_inside": [splitter.inside for splitter in splitters],
                    "head": pa.array(
                        [splitter.head for splitter in splitters], pa.binary()
                    ),
                    "tail": [splitter.unfinished for splitter in splitters],
                }
            )

    def plan_file(self, probes: pa.Table) -> pa.Table:
        """Propagate the quote state through one file's splits and reassemble records that span split boundaries."""
        splits, header, in_quotes, partial_record = [], None, False, b""
        for _, candidates in groupby(
            probes.sort_by("split").to_pylist(), lambda row: row["split"]
        ):
            (split,) = (row for row in candidates if row["starts_inside"] == in_quotes)
            split["has_header"] = header is None and split["first_line"] is not None
            split["crossing"] = None
            if split["head"] is not None:
                split["crossing"], partial_record = partial_record + split["head"], b""
            partial_record = (partial_record + split["tail"])[
                : self.max_record_bytes + 1
            ]
            header, in_quotes = header or split["first_line"], split["ends_inside"]
            splits.append(split)
        error = "has a quoted cell that is never closed" if in_quotes else None
        fields = {
            "file": pa.int64(),
            "split": pa.int64(),
            "header": pa.binary(),
            "has_header": pa.bool_(),
        }
        fields |= {
            "starts_inside": pa.bool_(),
            "crossing": pa.binary(),
            "fault": pa.string(),
        }
        return pa.Table.from_pylist(
            [split | {"header": header, "fault": error} for split in splits],
            pa.schema(fields),
        )

    def inner_records(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.Array]]:
        """Yield (layout, records) for the records fully contained in each planned split, excluding headers."""
        for _, chunks in _group_by_split(batches):
            first_chunk = next(chunks)
            (plan,) = (
                first_chunk.select(["layout", "has_header", "starts_inside"])
                .slice(0, 1)
                .to_pylist()
            )
            splitter = _RecordSplitter(self, plan["starts_inside"])
            skip_header = plan["has_header"]
            for chunk in chain([first_chunk], chunks):
                records = splitter.feed(_Lines(chunk["line"], self.separator))
                if splitter.longest > self.max_record_bytes:
                    raise MalformedCsvError(f"A file {self.too_long}")
                if (
                    skip_header
                    and (
                        header_index := pc.match_substring_regex(records, r"[^\r\n]")
                        .index(True)
                        .as_py()
                    )
                    >= 0
                ):
                    records = records[header_index + 1 :]
                    skip_header = False
                yield plan["layout"], records

    def crossing_records(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.Array]]:
        """Yield (layout, records) for the records that `plan_file` reassembled across split boundaries."""
        for batch in batches:
            for layout, record in zip(
                batch["layout"].to_pylist(), batch["crossing"].to_pylist()
            ):
                if len(record) > self.max_record_bytes:
                    raise MalformedCsvError(f"A file {self.too_long}")
                yield layout, pa.array([record], pa.binary())


def to_record_batches(
    record_groups: Iterable[tuple[int, pa.Array]],
) -> Iterator[pa.RecordBatch]:
    """Prepare records for `from_csv`: decode them, strip line endings and drop empty records.

    `bare_cells` is the record's cell count if no cell contains a comma or a quote, and 0 otherwise.
    """
    for layout, records in record_groups:
        try:
            records = pc.ascii_rtrim(records.cast(pa.string()), "\r\n")
        except pa.ArrowInvalid as error:
            raise MalformedCsvError(
                f"A file has a record that is not UTF-8: {error}"
            ) from None
        records = records.filter(pc.not_equal(records, ""))
        is_simple = pc.match_substring_regex(records, _SIMPLE_RECORD)
        bare_cells = pc.if_else(
            is_simple, pc.add(pc.count_substring(records, ","), 1), 0
        ).cast(pa.int32())
        requote_mask = ~is_simple.to_numpy(zero_copy_only=False)
        requote_mask[requote_mask.copy()] = _needs_requoting(
            records.filter(requote_mask)
        )
        if requote_mask.any():
            records = pc.replace_with_mask(
                records,
                requote_mask,
                pa.array(
                    map(_quote_all_cells, records.filter(requote_mask).to_pylist())
                ),
            )
        yield pa.record_batch(
            {
                "layout": pa.repeat(layout, len(records)),
                "record": records,
                "bare_cells": bare_cells,
            }
        )


def _needs_requoting(records: pa.Array) -> np.ndarray:
    """Flag records that `from_csv` could misparse: it stops at an unquoted U+FFFF and corrupts text after a closing quote."""
    is_regular = pc.match_substring_regex(records, _REGULAR_RECORD)
    return pc.or_(
        pc.invert(is_regular), pc.match_substring(records, "\uffff")
    ).to_numpy(zero_copy_only=False)


def _quote_all_cells(record: str) -> str:
    return _CELL_PARTS.sub(
        lambda match: '"' + (match[1] or "") + match[2].replace('"', '""') + '"', record
    )


def _slice_buffer(text: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(text)],
    )


class _Lines:
    """Consecutive lines, re-split at every LF, CRLF or CR, with each line's quote state transition."""

    def __init__(self, lines: pa.Array, separator: bytes):
        self.text = (
            pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), separator)[
                0
            ].as_py()
            + separator
        )
        data = np.frombuffer(self.text, np.uint8)
        is_line_end = data == ord("\n")
        is_line_end |= (data == ord("\r")) & ~np.append(is_line_end[1:], False)
        self.ends = np.flatnonzero(is_line_end) + 1
        self._recut = _slice_buffer(self.text, np.append(0, self.ends))
        self._from_outside = self._each_ends_inside(False)

    def end_inside(self, starts_in_quotes: bool) -> np.ndarray:
        from_outside = self._from_outside
        if not starts_in_quotes and not from_outside.any():
            return from_outside
        from_inside = self._each_ends_inside(True)
        # Each line either resets the quote state to a fixed value, toggles it, or leaves it unchanged.
        last_reset = np.maximum.accumulate(
            np.where(from_outside == from_inside, np.arange(len(self.ends)), -1)
        )
        toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
        return (
            np.append(from_outside ^ toggle_parity, starts_in_quotes)[last_reset]
            ^ toggle_parity
        )

    def _each_ends_inside(self, starts_in_quotes: bool) -> np.ndarray:
        return pc.match_substring_regex(
            self._recut, _ENDS_INSIDE_QUOTES[starts_in_quotes]
        ).to_numpy(zero_copy_only=False)


class _RecordSplitter:
    """Divides a split into a `head` (the end of an earlier split's record), complete records and an `unfinished` tail."""

    def __init__(self, reader: SplitReader, in_quotes: bool):
        self._kept_bytes = reader.max_record_bytes + 1
        self.inside = in_quotes
        self.head = None if in_quotes else b""
        self.unfinished = b""
        self.longest = 0

    def feed(self, lines: _Lines) -> pa.Array:
        ends_in_quotes = lines.end_inside(self.inside)
        text = self.unfinished + lines.text
        offsets = np.append(0, len(self.unfinished) + lines.ends[~ends_in_quotes])
        if self.head is None and len(offsets) > 1:
            self.head, offsets = text[: min(offsets[1], self._kept_bytes)], offsets[1:]
        self.inside, self.unfinished = (
            bool(ends_in_quotes[-1]),
            text[offsets[-1] :][: self._kept_bytes],
        )
        self.longest = np.diff(offsets).max(initial=self.longest)
        return _slice_buffer(text, offsets)


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[pa.RecordBatch]]]:
    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_boundary = (np.diff(batch["file"].to_numpy()) != 0) | (
                np.diff(batch["split"].to_numpy()) != 0
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(is_boundary) + 1, batch.num_rows]
            ):
                yield batch.slice(start, end - start)

    return groupby(
        iter_chunks(),
        lambda chunk: (chunk["file"][0].as_py(), chunk["split"][0].as_py()),
    )
