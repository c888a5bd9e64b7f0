"""Fill-in-the-middle: texts rearranged so that a model learns to write what stands between two parts.

A text is cut into prefix, middle and suffix.  A sentinel goes before each part, and the blocks then
change places inside one buffer: exchanging two neighbours takes three reversals.  Two orders exist,
``psm`` (prefix, suffix, middle) and ``spm`` (suffix, prefix, middle); some texts stay ``plain``.
The same exchange on the output restores the text exactly.

Where a text is cut and which form it takes follow from a seed and its id alone, so reruns agree and
rows repeated with their id give the same output.  Cuts are between code points; parts may be empty.
A null text is empty.  Empty texts and texts that hold a sentinel stay plain.  A null id counts as an
empty one.  Texts of any length are processed whole, about 8 MB at a time.  Other columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.batches import slices_by_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SLICE_BYTES = 8 << 20
#: Percentages of texts that are rearranged, and of those, that put the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20


def exchange(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Swap the blocks ``start:cut`` and ``cut:end`` where they stand."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def draws(doc_id: str | None, seed: str = "1") -> list[int]:
    """Four numbers of 32 bits for a document."""
    digest = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12)]


def rearrange(text: str, numbers: list[int]) -> tuple[bytes, str, int | None, int | None]:
    """Output, form, and the code points of prefix and middle, which are null in a plain text."""
    data, (a, b, stays, suffix_first) = text.encode(), numbers
    if not text or stays % 100 >= REARRANGED or any(s in data for s in (PREFIX, SUFFIX, MIDDLE)):
        return data, "plain", None, None
    first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    buffer = bytearray(data)
    middle = len(text[:first].encode())
    suffix = middle + len(text[first:second].encode())
    for at, sentinel in ((suffix, SUFFIX), (middle, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle, suffix = middle + len(PREFIX), suffix + len(PREFIX + MIDDLE)
    form = "spm" if suffix_first % 100 < SUFFIX_FIRST else "psm"
    exchange(buffer, 0 if form == "spm" else middle, suffix, len(buffer))
    return bytes(buffer), form, first, second - first


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "spm":
        exchange(buffer, 0, buffer.index(PREFIX), len(buffer))
    else:
        exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def for_infilling(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: str = "1", restored: bool = False) -> DataFrame:
    """Per row of ``docs``: id, ``n, form, prefix_chars, middle_chars, output``; lengths in code points.

    With ``restored``, also the text rebuilt from ``output`` and ``form``, to verify a run.
    """
    id_type = docs.schema[id_col].dataType
    kinds = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"} | ({"restored": "string"} if restored else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                made = [rearrange(t, draws(i, seed)) for t, i in zip(texts, part.column("number").to_pylist())]
                output, form, prefix, middle = (list(x) for x in zip(*made))
                columns = [part.column("id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(form, pa.string()),
                           pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
                if restored:
                    columns.append(pa.array([restore(o, f) for o, f in zip(output, form)], pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["id", *kinds])

    rows = docs.select(docs[id_col].alias("id"), docs[id_col].cast("string").alias("number"), docs[text_col].alias("text"))
    done = rows.mapInArrow(run, f"id {id_type.simpleString()}, " + ", ".join(f"{c} {kind}" for c, kind in kinds.items()))
    return done.withColumnRenamed("id", id_col)
