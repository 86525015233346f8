"""Run the jobs from the command line, for example with ``spark-submit``:

    spark-submit --py-files charseq.zip charseq/__main__.py char-frequency <input dir>... <output base>
    python -m charseq distinct-chars /exports/dt=2026-01-16 /out/distinct_chars
    python -m charseq seq-to-json /warehouse/seller_check/dt=2026-03-07 /out/json/dt=2026-03-07
    python -m charseq seq-dump /warehouse/seller_check/dt=2026-03-07 /out/dump --field nick --field rating

The character jobs write a new ``<output base>/<epoch millis>`` run directory; the export
and the dump write exactly the output path given and fail if it exists.
"""

from __future__ import annotations

import argparse

from charseq.functions.chars import CODEPOINT, UTF16
from charseq.plans.char_jobs import char_frequency_of_directories, distinct_chars_of_directories
from charseq.plans.export_jobs import dump_directory, export_directory_json
from charseq.session import build_session


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="charseq")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("distinct-chars", "char-frequency"):
        p = sub.add_parser(name)
        p.add_argument("inputs", nargs="+", help="input directories, then the output base")
        p.add_argument("--utf16", action="store_true", help="count UTF-16 code units")
    p = sub.add_parser("seq-to-json")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--unordered", action="store_true", help="skip the sort by key")
    p = sub.add_parser("seq-dump")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--field", action="append", dest="fields", help="project this field (repeatable)")
    p.add_argument("--shift", action="store_true", help="drop leading empty values like the classic tool")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job in ("distinct-chars", "char-frequency"):
        *dirs, base = args.inputs
        if not dirs:
            parser.error("give at least one input directory and an output base")
        unit = UTF16 if args.utf16 else CODEPOINT
        job = distinct_chars_of_directories if args.job == "distinct-chars" else char_frequency_of_directories
        out = job(spark, dirs, base, unit=unit)
    elif args.job == "seq-to-json":
        export_directory_json(spark, args.input, args.output, ordered=not args.unordered)
        out = args.output
    else:
        out = dump_directory(spark, args.input, args.output, names=args.fields, shift=args.shift)
    print(out)
    return out


if __name__ == "__main__":
    main()
