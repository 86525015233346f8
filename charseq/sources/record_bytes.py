"""Records of SequenceFiles from their bytes to text, for maps of any depth.

Raw records (``key`` and ``value`` as stored, with their classes) come from Hadoop's reader for
files on a file system, or from :func:`records_of_contents` for whole files kept in a binary
column. :func:`with_record_text` turns each into its dump line or JSON object. A record that
can't be decoded gets no text but a ``problem``, and all others go on.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from charseq.functions.text_forms import java_number_text
from charseq.functions.writables import decode_map, decode_text, read_vlong, take

RAW = "key_class string, value_class string, key binary, value binary"
UNREADABLE = (ValueError, KeyError, IndexError, struct.error, zlib.error, RecursionError)


def _short(class_name: str) -> str:
    return class_name.rsplit(".", 1)[-1]


def _plain_text(cls: str, data: bytes) -> str:
    """The text of a key or value that isn't a map."""
    buf = memoryview(data)
    if cls == "Text":
        return decode_text(buf, 0)[0]
    if cls == "BytesWritable":
        return take(buf, 4, struct.unpack_from(">i", buf)[0])[0].hex(" ")
    if cls == "NullWritable":
        return "(null)"
    if cls == "BooleanWritable":
        return "true" if buf[0] else "false"
    kinds = {"LongWritable": ">q", "IntWritable": ">i", "FloatWritable": ">f", "DoubleWritable": ">d"}
    if cls not in kinds:
        raise ValueError(f"unknown class {cls}")
    number = struct.unpack_from(kinds[cls], buf)[0]
    return str(number) if isinstance(number, int) else java_number_text(number, single=cls == "FloatWritable")


def _value_text(e: dict, pair: str, between: str, around: tuple[str, str]) -> str:
    """An entry's value; maps as their sorted ``name<pair>value`` joined by ``between``."""
    cls = e["value_class"]
    if cls == "MapWritable":
        inner = [f"{n}{pair}{v}" for n, v in _sorted_texts(e["entries"], pair, between, around)]
        return between.join(inner).join(around)
    if cls in ("FloatWritable", "DoubleWritable"):
        single = cls == "FloatWritable"
        return java_number_text(e["float_value" if single else "double_value"], single=single)
    if cls == "BytesWritable":
        return e["bytes_value"].hex(" ")
    if cls == "BooleanWritable":
        return "true" if e["bool_value"] else "false"
    if cls == "NullWritable":
        return "(null)"
    return str(e[{"Text": "text_value", "LongWritable": "long_value", "IntWritable": "int_value"}[cls]])


def _sorted_texts(entries: list[dict], pair: str, between: str, around: tuple[str, str]) -> list[tuple[str, str]]:
    return sorted(((e["name"], _value_text(e, pair, between, around)) for e in entries),
                  key=lambda x: (x[0].encode(), x[1].encode()))


def map_json(entries: list[dict]) -> str:
    """One member for each entry name: LongWritable values as numbers, all others as text."""
    members = {e["name"]: e["long_value"] if e["value_class"] == "LongWritable" else _value_text(e, "=", ", ", ("{", "}"))
               for e in entries}
    return json.dumps(members, ensure_ascii=False)


def map_line(names: Sequence[str] | None = None, shift: bool = False) -> Callable[[list[dict]], str]:
    """The dump line of a map without its key: all fields as ``name=value``, or the values of ``names``
    in order, where ``shift`` drops leading empty ones."""
    def line(entries: list[dict]) -> str:
        texts = _sorted_texts(entries, ":", ",", ("", ""))
        if names is None:
            return "\t".join(f"{n}={v}" for n, v in texts)
        first = {n: v for n, v in reversed(texts)}
        values = [first.get(n, "") for n in names]
        while shift and len(values) > 1 and not values[0]:
            values.pop(0)
        return "\t".join(values)

    return line


def with_record_text(raw: DataFrame, map_text: Callable[[list[dict]], str], keep: Sequence[str]) -> DataFrame:
    """``keep``, ``key`` (text), ``text`` and ``problem`` for raw records; maps rendered by ``map_text``.

    ``text`` and, if need be, ``key`` are null where ``problem`` says why a record can't be decoded.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key_class, value_class, key, value in zip(*(c.to_pylist() for c in batch.columns[-4:]), strict=True):
                name = text = problem = None
                try:
                    name = _plain_text(key_class, key)
                    text = map_text(decode_map(memoryview(value))[0]) if value_class == "MapWritable" else _plain_text(
                        value_class, value)
                except UNREADABLE as e:
                    problem = f"{type(e).__name__}: {e}"
                out.append((name, text, problem))
            columns = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-4], *(pa.array(c, pa.string()) for c in columns)], [*keep, "key", "text", "problem"])

    schema = T.StructType([*(raw.schema[c] for c in keep), *(T.StructField(c, T.StringType()) for c in ("key", "text", "problem"))])
    return raw.select(*keep, "key_class", "value_class", "key", "value").mapInArrow(render, schema)


def file_records(content: bytes) -> Iterator[tuple[str, str, bytes, bytes]]:
    """Key class, value class, key and value of every record of a whole SequenceFile (version 6)."""
    buf = memoryview(content)
    if bytes(buf[:3]) != b"SEQ" or buf[3] != 6:
        return
    key_class, pos = decode_text(buf, 4)
    value_class, pos = decode_text(buf, pos)
    classes = _short(key_class), _short(value_class)
    packed, blocks, pos = buf[pos], buf[pos + 1], pos + 2
    if packed:
        _, pos = decode_text(buf, pos)
    n_meta, pos = struct.unpack_from(">i", buf, pos)[0], pos + 4
    for _ in range(2 * n_meta):
        _, pos = decode_text(buf, pos)
    pos += 16  # the sync marker
    unpack = lambda data: zlib.decompress(data, wbits=47)  # zlib and gzip alike
    while pos < len(buf):
        length, pos = struct.unpack_from(">i", buf, pos)[0], pos + 4
        if length == -1:
            pos += 16
            if not blocks:
                continue
            n, pos = read_vlong(buf, pos)
            parts = []
            for _ in range(4):  # key lengths, keys, value lengths, values
                size, pos = read_vlong(buf, pos)
                data, pos = take(buf, pos, size)
                parts.append(memoryview(unpack(data) if data else b""))
            at = [0, 0, 0, 0]
            for _ in range(n):
                record = []
                for lengths in (0, 2):
                    size, at[lengths] = read_vlong(parts[lengths], at[lengths])
                    data, at[lengths + 1] = take(parts[lengths + 1], at[lengths + 1], size)
                    record.append(data)
                yield *classes, *record
            continue
        key_length, pos = struct.unpack_from(">i", buf, pos)[0], pos + 4
        key, pos = take(buf, pos, key_length)
        value, pos = take(buf, pos, length - key_length)
        yield *classes, key, unpack(value) if packed else value


def records_of_contents(contents: DataFrame, id_col: str, content_col: str = "content") -> DataFrame:
    """Raw records of whole SequenceFiles in a binary column: ``id_col``, ``pos`` (from 0) and classes and
    bytes. Content that is no SequenceFile has none. Records are dealt out evenly afterwards, since one
    file may hold most of them."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [id_col, "pos", "key_class", "value_class", "key", "value"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary(), pa.binary()]
        for batch in batches:
            for file_id, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                for pos, record in enumerate(file_records(content or b"")):
                    rows.append((file_id, pos, *record))
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    n = contents.sparkSession.sparkContext.defaultParallelism
    files = contents.select(id_col, content_col).repartition(n)
    return files.mapInArrow(read, f"{id_col} long, pos long, {RAW}").repartition(4 * n)
