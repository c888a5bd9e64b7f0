"""Byte-level BPE encoding and decoding over Arrow batches with the tokenizers library.

A rank file lists byte strings with their ranks.  The vocabulary is written in the 256 printable
characters that stand for the bytes, and every way to join two entries into a third becomes a
merge, in rank order, so that the library merges as the ranks say.

``encode`` splits texts by a pattern and returns the ids of each text, on request with the
character at which each token ends.  Texts are first cut before white space that follows another
character, where the pattern cuts too; each distinct part is encoded once per task while it is
remembered.  ``decode`` reverses the byte table and joins bytes before it reads characters, so
characters split over several tokens come back whole.

Null and empty texts have no ids and decode to nothing.  Special tokens do not exist: their
strings in a text are ordinary text.  Every row gives one row; other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import slices_by_bytes

#: How texts are split before merging: English endings, then words, numbers and signs with at
#: most one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 1 << 20
#: Bytes of parts with their ids that a task remembers before it starts afresh, and what each part takes besides.
REMEMBERED, EACH = 32 << 20, 200
#: Unicode's white space, as the split pattern understands it.
_SPACE = "\t-\r \x85\xa0  -     　"
_SPACE_SET = frozenset(re.findall(f"[{_SPACE}]", "".join(map(chr, range(0x3001)))))
#: Parts encoded in one call.
JOINED = 2_000
_PART = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


@cache
def byte_characters() -> list[str]:
    """The printable character that stands for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks from a file of base64 text and number per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


def tokenizer_json(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """The tokenizers library's description of a rank file."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    chars = byte_characters()
    named = {t: "".join(chars[b] for b in t) for t in ranks}
    merges = []
    for token, _ in sorted(ranks.items(), key=lambda x: x[1]):
        halves = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        merges += [(named[a], named[b]) for a, b in sorted(halves, key=lambda h: (ranks[h[0]], ranks[h[1]]))]
    built = Tokenizer(models.BPE(vocab={named[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    built.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return built.to_str()


class Encoder:
    """Ids of texts, by a tokenizer given as JSON."""

    def __init__(self, description: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.remembered, self.known, self.held = remembered, {}, 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = [_PART.findall(t) for t in texts]
        if self.held > self.remembered:
            self.known, self.held = {}, 0
        ids = [[*map(self.known.get, p)] for p in parts]
        self.learn({x for p, i in zip(parts, ids) if None in i for x, y in zip(p, i) if y is None})
        return [
            np.frombuffer(b"".join([self.known[x] if y is None else y for x, y in zip(p, i)] if None in i else i), np.int32)
            for p, i in zip(parts, ids)
        ]

    def learn(self, new: set[str]) -> None:
        self.held += EACH * len(new) + 2 * sum(map(len, new))
        # Those from white space to another character stand side by side in one text: a call for
        # each would take longer than the merging itself.
        joined = [p for p in new if p[0] in _SPACE_SET and p[-1] not in _SPACE_SET]
        alone = list(new.difference(joined))
        for p, found in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[p] = np.array(found.ids, np.int32).tobytes()
        for a in range(0, len(joined), JOINED):
            some = joined[a : a + JOINED]
            ids = np.array(self.tokenizer.encode("".join(some), add_special_tokens=False).ids, np.int32)
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(p.encode()) for p in some])) + 1
            raw, ends = ids.tobytes(), (ends * 4).tolist()
            self.known.update((p, raw[i:j]) for p, i, j in zip(some, [0, *ends], ends))


def byte_strings(names: dict[int, str]) -> list[bytes]:
    """The bytes of each id, from its name in printable characters."""
    table, chars = [b""] * (max(names) + 1), {c: b for b, c in enumerate(byte_characters())}
    for i, name in names.items():
        table[i] = bytes(chars[c] for c in name)
    return table


def joined_bytes(ids: np.ndarray, table: list[bytes]) -> bytes:
    return b"".join(map(table.__getitem__, ids.tolist()))


def character_ends(text: str, ids: np.ndarray, id_bytes: np.ndarray) -> np.ndarray:
    """For each token, how many characters of the text have begun by its end."""
    begins = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    return np.concatenate([[0], np.cumsum(begins)])[np.cumsum(id_bytes[ids])].astype(np.int32)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *parts])))


def encode(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
    pattern: str = SPLIT_PATTERN, offsets: bool = False, decoded: bool = False, keep: tuple[str, ...] = (),
) -> DataFrame:
    """``(id, ids)``, with ``offsets`` also ``char_ends``, for every row of ``docs``.

    With ``decoded``, the ids are decoded again in the same step, into the column of that name, to
    verify a run.  Columns named in ``keep`` stay, in the struct ``row``.
    """
    # As large as the vocabulary, whatever the input.
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(ranks, pattern))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        table = byte_strings({i: name for name, i in encoder.tokenizer.get_vocab().items()}) if decoded else []
        for batch in batches:
            for part in slices_by_bytes(batch, "text", SLICE_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = encoder.encode(texts)
                columns = {"id": part.column("id"), "ids": _lists(ids)}
                if offsets:
                    columns["char_ends"] = _lists([character_ends(t, i, encoder.sizes) for t, i in zip(texts, ids)])
                if decoded:
                    columns["decoded"] = pa.array([joined_bytes(i, table) for i in ids], pa.binary())
                yield pa.RecordBatch.from_pydict(columns | ({"row": part.column("row")} if keep else {}))

    rows = docs.select(
        docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"), *[F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row")] * bool(keep))
    schema = T.StructType.fromDDL("id long, ids array<int>" + ", char_ends array<int>" * offsets + ", decoded binary" * decoded)
    return rows.mapInArrow(run, schema.add(rows.schema["row"]) if keep else schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the UTF-8 bytes of its ids in column ``to``; ``cast("string")`` reads them."""
    named = {rank: "".join(byte_characters()[b] for b in token) for token, rank in ranks.items()}
    shared = encoded.sparkSession.sparkContext.broadcast(named)
    table: list[bytes] = []

    @F.arrow_udf("binary")
    def joined(ids: pa.Array) -> pa.Array:
        if not table:
            table.extend(byte_strings(shared.value))
        return pa.array([joined_bytes(x.values.to_numpy(), table) if x.is_valid else b"" for x in ids], pa.binary())

    return encoded.withColumn(to, joined(F.col(ids_col)))
