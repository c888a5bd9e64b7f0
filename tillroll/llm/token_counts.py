"""Token counts of whole texts under a sentencepiece model, without keeping the tokens.

Texts are cut at safe boundaries, before a run of spaces that follows another character: no
piece of the vocabulary crosses such a cut, so the counts of the parts add up to the count of the
text.  Each slice of an Arrow batch, balanced by bytes, sends its parts not seen before to the
library in one batch and keeps only their lengths.  A model for which the cut is not safe (its
pieces cross spaces, or it drops repeated spaces) gets whole texts instead.

Null and empty texts have no tokens.  Every row gives one row, also repeated ones and ones with a
null id; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.batches import slices_by_bytes, text_sizes

SLICE_BYTES = 4 << 20
#: Bytes of parts that a task remembers before it starts afresh, and what each part takes besides.
REMEMBERED, EACH = 96 << 20, 160
_PART = re.compile("[ ▁]+[^ ▁]*")


class PieceCounter:
    """Counts tokens with a sentencepiece model given as the bytes of its file."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_proto=model)
        self.remembered, self.known, self.held = remembered, {}, 0
        crossing = any(
            re.search("[^▁]▁", self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())
        )
        spaced = self.pieces.encode("a  b", out_type=str)
        self.cuts = not crossing and "".join(spaced) == "▁a▁▁b"
        # A last space has nothing after it to stand before.
        self.last_space = len(self.pieces.encode("a ")) - len(self.pieces.encode("a"))

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.pieces.encode(texts, num_threads=1)] if texts else []

    def count(self, texts: list[str]) -> list[int]:
        if not self.cuts:
            return self.lengths(texts)
        parts = [_PART.findall(f" {t}") if t else [] for t in texts]
        if self.held > self.remembered:
            self.known, self.held = {}, 0
        self.known |= {" ": self.last_space, "▁": self.last_space}
        counts = [[*map(self.known.get, p)] for p in parts]
        new = list({x for p, c in zip(parts, counts) if None in c for x, y in zip(p, c) if y is None})
        self.held += EACH * len(new) + sum(map(len, new))
        # The model puts a space of its own before each part, in place of the first one here.
        self.known.update(zip(new, self.lengths([p[1:] for p in new])))
        return [sum([self.known[x] if y is None else y for x, y in zip(p, c)] if None in c else c) for p, c in zip(parts, counts)]


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row of ``docs``.

    The model file is read where the job is submitted and travels with the tasks.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                counts = counter.count([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(text_sizes(part.column("text")), pa.int64()), pa.array(counts, pa.int64())],
                    ["id", "n_bytes", "n_tokens"],
                )

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
