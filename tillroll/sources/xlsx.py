"""Decode spreadsheet workbooks (.xlsx) into sheet rows on the executors.

Spark has no spreadsheet source, so workbooks are read with the ``binaryFile``
source and decoded inside ``mapInArrow``.  A first pass lists the sheets of every workbook with
their headers, so files and sheets may have any name and columns any order.  Then each (file,
sheet) pair is its own task: a sheet is one XML part of one file and cannot be split, but many
workbooks and sheets decode in parallel.  Rows leave a task in chunks, so it holds the packed
file and the texts its cells share, but never a whole decoded sheet.

Spreadsheet programs write nearly every row in one plain form.  The tags of such rows are found
and checked many at a time, and the texts between them become columns without a step for each cell.
From the first chunk that has a row of another form, the rest of the sheet goes through the XML parser.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import WORKBOOK_SCHEMA
from tillroll.session import materialize

# The decoder runs on Python workers; ship it by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header cells of the source sheets and the column each one fills.
SHEET_HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_SHEET_DATA, _ROW = (f"{{{_NS['m']}}}{tag}" for tag in ("sheetData", "row"))
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_EPOCH_SECONDS = int((_EXCEL_EPOCH - dt.datetime(1970, 1, 1)).total_seconds())
_TEXT = {"invoice", "stock_code", "description", "country"}
CHUNK_ROWS = 10_000
# Unpacked XML that is taken apart at once.
CHUNK_BYTES = 4 << 20

SHEET_TYPES = pa.schema(
    [
        ("sheet", pa.string()),
        ("sheet_row", pa.int64()),
        ("invoice", pa.string()),
        ("stock_code", pa.string()),
        ("description", pa.string()),
        ("quantity", pa.int64()),
        ("invoice_date", pa.timestamp("us")),
        ("price", pa.float64()),
        ("customer_id", pa.float64()),
        ("country", pa.string()),
    ]
)

# What a cell of the plain form may say besides its place; the type is that of its value.
_PLAIN_CELL = re.compile(r'(?: s="[0-9]+")?(?: t="(\w+)")?/?')
# The tags of plain rows, and which may follow which.  The open ones may have attributes.
_TAGS = ['<row r="', '<c r="', "<is>", "<t>", "<t ", "<v>", "</t>", "</is>", "</v>", "</c>", "</row>"]
_AT_ROW, _AT_CELL, _AT_IS, _AT_TEXT, _AT_LONG_TEXT, _AT_VALUE, _AT_END, _AT_EMPTY, _UNKNOWN = 0, 1, 2, 3, 4, 5, 10, 11, 12
# Two bytes tell them apart; then all bytes, of eight at most, have to agree.
_TAG_OF = np.full(1 << 16, _UNKNOWN, np.int8)
_TAG_OF[[int.from_bytes(text[1:3].encode(), "little") for text in _TAGS]] = range(len(_TAGS))
_TAG_BYTES = np.array([int.from_bytes(text.encode(), "little") for text in _TAGS] + [1, 1], np.uint64)
_TAG_MASK = np.array([2 ** (8 * len(text)) - 1 for text in _TAGS] + [0, 0], np.uint64)
_FOLLOW = np.zeros((13, 13), bool)
for _tag, _next in enumerate([[1, 10, 11], [2, 5], [3, 4], [6], [6], [8], [7], [9], [9], [1, 10, 11], [0], [1, 10, 11]]):
    _FOLLOW[_tag, _next] = True


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def column_letters(i: int) -> str:
    """The letters of the ``i``-th column of a sheet, from 1."""
    letters = ""
    while i:
        i, r = divmod(i - 1, 26)
        letters = chr(65 + r) + letters
    return letters


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _sheet_parts(book: zipfile.ZipFile) -> dict[str, str]:
    """The worksheets of a workbook: their names, and where each one lies in the file."""
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels if r.get("Type", "").endswith("/worksheet")}
    found = {s.get("name"): targets.get(s.get(_REL)) for s in workbook.iter(f"{{{_NS['m']}}}sheet")}
    return {name: t.lstrip("/") if t.startswith("/") else f"xl/{t}" for name, t in found.items() if t}


def _cell_value(cell, strings: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    return None if v is None else _value(kind, v.text or "", strings)


def _value(kind: str, text: str, strings: list[str]):
    if kind == "inlineStr":
        return text
    if not text and kind != "str":
        return None
    if kind == "s":
        return strings[int(text)]
    if kind in ("str", "e", "d"):
        return text
    if kind == "b":
        return text == "1"
    return float(text)


def _typed(column: str, value):
    """A decoded cell as the workbook column's type; text cells keep their text exactly."""
    if value is None:
        return None
    if column in _TEXT:
        if isinstance(value, float):
            return str(int(value)) if value.is_integer() else repr(value)
        return str(value)
    if column == "invoice_date":
        if isinstance(value, float):
            return _EXCEL_EPOCH + dt.timedelta(seconds=round(dt.timedelta(days=value).total_seconds()))
        return dt.datetime.fromisoformat(str(value))
    if column == "quantity":
        return int(float(value))
    return float(value)


def _rows(book: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, dict]]:
    """Row numbers and cells by column number.  Both may be left out in the file and then follow on."""
    parent, number = None, 0
    for event, row in ElementTree.iterparse(book.open(part), ("start", "end")):
        if event == "start" and row.tag == _SHEET_DATA:
            parent = row
        if event == "start" or row.tag != _ROW:
            continue
        number = int(row.get("r") or number + 1)
        values, column = {}, 0
        for cell in row.findall("m:c", _NS):
            place = _CELL_REF.match(cell.get("r") or "")
            column = _column_index(place.group(1)) if place else column + 1
            values[column] = _cell_value(cell, strings)
        yield number, values
        parent.clear()


def _headers(values: dict) -> dict[int, str]:
    return {i: SHEET_HEADERS[str(v)] for i, v in values.items() if str(v) in SHEET_HEADERS}


def sheet_problems(content: bytes) -> Iterator[tuple[str | None, str | None]]:
    """Each sheet of a workbook with the reason why it cannot be loaded, None if it can."""
    try:
        book = zipfile.ZipFile(io.BytesIO(content))
        parts, strings = _sheet_parts(book), _shared_strings(book)
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError):
        yield None, "not a workbook"
        return
    for sheet, part in parts.items():
        number, values = next(_rows(book, part, strings), (1, {}))
        held = _headers(values).values() if number == 1 else ()
        missing = [header for header, name in SHEET_HEADERS.items() if name not in held]
        yield sheet, f"missing headers: {', '.join(missing)}" if missing else None


def decode_sheet(content: bytes, sheet: str) -> Iterator[dict]:
    """Rows of one worksheet as dicts keyed by workbook column, row 1 being the headers."""
    book = zipfile.ZipFile(io.BytesIO(content))
    columns: dict[int, str] = {}
    for number, values in _rows(book, _sheet_parts(book)[sheet], _shared_strings(book)):
        if number == 1:
            columns = _headers(values)
            continue
        out = {name: None for name in SHEET_HEADERS.values()}
        for i, name in columns.items():
            out[name] = _typed(name, values.get(i))
        out["sheet"], out["sheet_row"] = sheet, number
        yield out


def _chunks(book: zipfile.ZipFile, part: str) -> Iterator[bytes]:
    """The XML of a worksheet, cut after ends of rows."""
    with book.open(part) as xml:
        rest = b""
        while block := xml.read(CHUNK_BYTES):
            block = rest + block
            end = block.rfind(b"</row>") + len(b"</row>")
            end = end if end >= len(b"</row>") else len(block)
            yield block[:end]
            rest = block[end:]
        yield rest


def _slices(xml: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between ``starts`` and ``ends``, which rise and do not overlap."""
    edges = np.stack([starts, ends], axis=1).astype(np.int32).ravel()
    between = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(xml))
    return between.take(pa.array(np.arange(0, len(edges), 2)))


def _unescaped(texts: pa.Array) -> pa.Array:
    escaped = pc.match_substring(texts, "&")
    if not pc.any(escaped).as_py():
        return texts
    plain = [ElementTree.fromstring(f"<t>{text}</t>").text or "" for text in texts.filter(escaped).to_pylist()]
    return pc.replace_with_mask(texts, escaped, pa.array(plain, pa.string()))


def _column(name: str, kinds: list[str], kind: np.ndarray, texts: pa.Array, strings: pa.Array) -> pa.Array:
    """One column's plain cells; ``kind`` is the place of each cell's type in ``kinds``."""
    seen, to = {kinds[i] for i in np.unique(kind)}, SHEET_TYPES.field(name).type
    if name in _TEXT and seen == {"inlineStr"}:
        return _unescaped(texts)
    if name in _TEXT and seen == {"s"}:
        return strings.take(texts.cast(pa.int64()))
    if name in _TEXT or seen != {"n"}:
        shared = strings.to_pylist() if "s" in seen else []
        cells = zip(kind.tolist(), _unescaped(texts).to_pylist(), strict=True)
        return pa.array([_typed(name, _value(kinds[k], text, shared)) for k, text in cells], to)
    numbers = pc.if_else(pc.equal(texts, ""), None, texts).cast(pa.float64())
    if name == "invoice_date":
        # To microseconds first and then to seconds, as single cells are rounded.
        seconds = np.rint(np.rint(numbers.fill_null(0).to_numpy(zero_copy_only=False) * 86_400e6) / 1e6)
        stamps = pa.array((seconds.astype("int64") + _EPOCH_SECONDS) * 1_000_000).cast(to)
        return pc.if_else(numbers.is_valid(), stamps, None)
    return numbers.cast(to, safe=False)


def _tags(data: np.ndarray, opens: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """Which of ``_TAGS`` begins at each of ``opens``; cells without content are a kind of their own."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[opens]
    tag = _TAG_OF[(words >> np.uint64(8)).astype(np.uint16)]
    tag[words & _TAG_MASK[tag] != _TAG_BYTES[tag]] = _UNKNOWN
    ended = data[closes - 1] == ord("/")
    tag[ended & ((tag == _AT_ROW) | (tag == _AT_LONG_TEXT))] = _UNKNOWN
    tag[ended & (tag == _AT_CELL)] = _AT_EMPTY
    return tag


def _digits(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that stand at ``at``, and where they end."""
    number, end = np.zeros(len(at), np.int64), at.copy()
    for _ in range(9):
        digit = data[end].astype(np.int64) - ord("0")
        more = (digit >= 0) & (digit <= 9)
        number = np.where(more, number * 10 + digit, number)
        end += more
    return number, end


def _plain_batch(sheet: str, xml: bytes, place: dict[str, int], strings: pa.Array) -> pa.RecordBatch | None:
    """The rows in ``xml``, which holds whole rows and nothing else; None if one is not plain."""
    data = np.frombuffer(xml + bytes(16), np.uint8)
    opens, closes = np.flatnonzero(data == ord("<")), np.flatnonzero(data == ord(">"))
    if len(opens) != len(closes) or opens[0] != 0 or (closes < opens).any() or (closes[:-1] > opens[1:]).any():
        return None
    tag = _tags(data, opens, closes)
    bare = (tag[:-1] < _AT_TEXT) | (tag[:-1] > _AT_VALUE)
    if tag[0] != _AT_ROW or tag[-1] != _AT_END or not _FOLLOW[tag[:-1], tag[1:]].all() or (bare & (closes[:-1] + 1 != opens[1:])).any():
        return None
    rows = np.flatnonzero(tag == _AT_ROW)
    numbers, ends = _digits(data, opens[rows] + len("<row r=\""))
    cells = np.flatnonzero((tag == _AT_CELL) | (tag == _AT_EMPTY))
    row = np.searchsorted(rows, cells) - 1
    # The place of a cell: one or two letters, and as many digits as its row has.
    at = opens[cells] + len("<c r=\"")
    first, second = data[at].astype(np.int64) - 64, data[at + 1].astype(np.int64) - 64
    column = np.where(second > 0, first * 26 + second, first)
    quote = at + 1 + (second > 0) + (ends - opens[rows] - len("<row r=\""))[row]
    rising = (column[1:] > column[:-1]) | (row[1:] > row[:-1])
    if (data[ends] != ord('"')).any() or (data[quote] != ord('"')).any() or not rising.all():
        return None
    if (first < 1).any() or (np.maximum(first, second) > 26).any():
        return None
    said = _slices(xml, quote + 1, closes[cells]).dictionary_encode() if len(cells) else pa.array([], pa.string()).dictionary_encode()
    forms = [_PLAIN_CELL.fullmatch(text) for text in said.dictionary.to_pylist()]
    if not all(forms):
        return None
    kinds, kind = [form.group(1) or "n" for form in forms], said.indices.to_numpy()
    inline, empty = np.array([k == "inlineStr" for k in kinds], bool)[kind], tag[cells] == _AT_EMPTY
    if (~empty & (inline != (tag[cells + 1] == _AT_IS))).any():
        return None
    value = cells + np.where(empty, 0, 1 + inline)
    starts, stops = closes[value] + 1, opens[value + 1]
    arrays = [pa.repeat(pa.scalar(sheet), len(rows)), pa.array(numbers)]
    for name in SHEET_TYPES.names[2:]:
        held = np.flatnonzero((column == place.get(name)) & (inline | ~empty))
        if not len(held):
            arrays.append(pa.nulls(len(rows), SHEET_TYPES.field(name).type))
            continue
        found = _column(name, kinds, kind[held], _slices(xml, starts[held], stops[held]), strings)
        if len(held) < len(rows):
            source = np.full(len(rows), -1)
            source[row[held]] = np.arange(len(held))
            found = found.take(pa.array(source, mask=source < 0))
        arrays.append(found)
    return pa.RecordBatch.from_arrays(arrays, schema=SHEET_TYPES)


def _plain_rows(book: zipfile.ZipFile, sheet: str, part: str, strings: list[str]) -> Iterator[pa.RecordBatch | None]:
    """Rows of a worksheet after its headers; ends with None at a chunk with a row that is not plain."""
    number, values = next(_rows(book, part, strings), (1, {}))
    place = {name: i for i, name in _headers(values).items()} if number == 1 else {}
    if not place:
        yield None
        return
    shared = pa.array(strings, pa.string())
    for at, xml in enumerate(_chunks(book, part)):
        rows = xml
        if at == 0:
            rows = xml[xml.find(b"</row>") + len(b"</row>") :] if b"<sheetData>" in xml and b"</row>" in xml else b"<"
        elif b"</row>" not in xml:
            # What follows the rows; a row without cells may be left there.
            rows = b"<" if xml.count(b"<row") > xml.count(b"<rowBreaks") or b"<!" in xml else b""
        if not rows:
            continue
        batch = None if rows == b"<" or b"\r" in rows else _plain_batch(sheet, rows, place, shared)
        yield batch
        if batch is None:
            return


def sheet_batches(content: bytes, sheet: str) -> Iterator[pa.RecordBatch]:
    """The rows that ``decode_sheet`` gives, as columns and in parts of at most ``CHUNK_ROWS`` rows."""
    book = zipfile.ZipFile(io.BytesIO(content))
    done = 0
    for batch in _plain_rows(book, sheet, _sheet_parts(book)[sheet], _shared_strings(book)):
        if batch is None:
            others = islice(decode_sheet(content, sheet), done, None)
            while chunk := list(islice(others, CHUNK_ROWS)):
                yield pa.RecordBatch.from_pylist(chunk, SHEET_TYPES)
            return
        done += len(batch)
        yield from (batch.slice(at, CHUNK_ROWS) for at in range(0, len(batch), CHUNK_ROWS))


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, sheet in zip(batch["content"], batch["sheet"]):
            yield from sheet_batches(bytes(content), sheet)


def _workbooks(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths).select("path", "content")


def find_sheets(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """path, sheet and problem of every sheet of every workbook; problem is null if it can be loaded."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = [(path, *found) for found in sheet_problems(bytes(content))]
                yield pd.DataFrame(rows, columns=["path", "sheet", "problem"])

    found = _workbooks(spark, paths).mapInPandas(listed, "path string, sheet string, problem string")
    return materialize(found, "workbook-sheets")


def read_sheets(spark: SparkSession, paths: str | Sequence[str], found: DataFrame) -> DataFrame:
    """Sheet rows of the ``found`` sheets without a problem, one task for each."""
    good = found.where("problem is null").select("path", "sheet")
    # Each file goes along with the name of one of its sheets.
    spread = _workbooks(spark, paths).join(good, "path").select("content", "sheet").repartition(max(good.count(), 1))
    return spread.mapInArrow(lambda books: _decode_batches(b.to_pandas() for b in books), WORKBOOK_SCHEMA)


def read_workbook_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Decode every sheet of every workbook under ``paths`` into sheet rows."""
    return read_sheets(spark, paths, find_sheets(spark, paths))
