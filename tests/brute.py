"""Plain-Python statements of the text rules, used as independent checks of the Spark jobs."""

from __future__ import annotations

import gzip
import re
import zlib
from collections import Counter


def file_bytes(name: str, content: bytes | None) -> bytes | None:
    if content is None:
        return None
    if name.endswith(".gz"):
        try:
            return gzip.decompress(content)
        except (EOFError, OSError, zlib.error):
            return None
    return content


def text_of(data: bytes) -> str:
    text = data.decode("utf-8", "replace")
    return text[1:] if text.startswith("﻿") else text


def lines_of(data: bytes) -> list[str]:
    text = text_of(data)
    if text == "":
        return []
    text = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", text)


def readable_files(listing: list[dict]) -> list[dict]:
    subdirs = {r["path"] for r in listing if r["is_dir"]}
    out = []
    for r in listing:
        if r["is_dir"] or r["dir"] in subdirs or r["name"][:1] in ("_", "."):
            continue
        data = file_bytes(r["name"], r["content"])
        if data is None:
            continue
        out.append({**r, "lines": lines_of(data), "text": text_of(data)})
    return out


def char_counts(lines, utf16: bool = False) -> Counter:
    c = Counter()
    for line in lines:
        if utf16:
            line = re.sub("[\U00010000-\U0010FFFF]", "??", line)
        c.update(line)
    return c
