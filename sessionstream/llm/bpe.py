"""Encode texts with a given BPE tokenizer, piece by piece between certain cuts, and decode them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionstream.llm.parts import in_parts

WHITE = b" \t\n\r"
BEFORE_WHITE = re.compile(r"(?<=[^ \t\n\r])(?=[ \t\n\r])")
LOT = 1_000_000  # characters whose fragments are held at a time


def byte_of_sign() -> dict[str, int]:
    """The byte that each sign stands for in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves; the others follow from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def joined_pairs(tokenizer_json: str) -> np.ndarray:
    """A table of 256 x 256: may the second byte follow the first inside a token?"""
    settings = json.loads(tokenizer_json)
    signs, word_end = byte_of_sign(), settings["model"].get("end_of_word_suffix") or ""
    pairs = np.zeros((256, 256), bool)
    tokens = [bytes(signs[c] for c in t.removesuffix(word_end) if c in signs) for t in settings["model"]["vocab"]]
    for token in tokens + [t["content"].encode() for t in settings.get("added_tokens", [])]:
        pairs[list(token[:-1]), list(token[1:])] = True
    return pairs


def fragment_pattern(pairs: np.ndarray) -> re.Pattern | None:
    """What to cut a text into, so that no token can reach across a cut.

    A cut is certain where two bytes meet that never do inside a token. Words and punctuation
    also split a text before the merges start, and a cut within a word would make a false
    word end. So cuts are made only beside white space, where every splitter cuts as well:
    before it, and after it too if no token begins with white space. ``None`` if tokens run on
    across white space: then there are no certain cuts.
    """
    white = list(WHITE)
    others = [b for b in range(256) if b not in white]
    if pairs[np.ix_(others, white)].any():
        return None
    if pairs[np.ix_(white, others)].any():
        return re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
    return re.compile(r"[^ \t\n\r]+|[ \t\n\r]+")


class FragmentEncoder:
    """Encodes fragments independently, each distinct one once, and concatenates their ids."""

    def __init__(self, tokenizer_json: str, remembered: int = 200_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.pattern = fragment_pattern(joined_pairs(tokenizer_json))
        special = [t for t in json.loads(tokenizer_json).get("added_tokens", []) if t["special"] and not t["normalized"]]
        self.separator = special[0] if special and self.pattern else None
        self.ids: dict[str, bytes] = {}
        self.remembered = remembered

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit integers."""
        out: list[list[bytes]] = [[] for _ in texts]
        for lot in self.lots(texts):
            cut = [self.pattern.findall(part) if self.pattern else [part] for _, part in lot]
            self.learn({fragment for fragments in cut for fragment in fragments if fragment not in self.ids})
            for (text, _), fragments in zip(lot, cut, strict=True):
                out[text].append(b"".join(map(self.ids.__getitem__, fragments)))
            if len(self.ids) > self.remembered:
                self.ids.clear()
        return [b"".join(parts) for parts in out]

    def lots(self, texts: list[str]) -> Iterator[list[tuple[int, str]]]:
        """The texts with their numbers, some at a time; long ones in parts that end at certain cuts."""
        lot, size = [], 0
        for number, text in enumerate(texts):
            start = 0
            while start < len(text):
                found = BEFORE_WHITE.search(text, start + LOT) if self.pattern and len(text) - start > LOT else None
                end = found.start() if found else len(text)
                lot.append((number, text[start:end]))
                start, size = end, size + end - start
                if size >= LOT:
                    yield lot
                    lot, size = [], 0
        yield lot

    def learn(self, fragments: set[str]) -> None:
        """Encode fragments that are not remembered."""
        new = list(fragments)
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            self.ids.update(zip(part, self.encoded_together(part) or self.encoded_singly(part), strict=True))

    def encoded_together(self, fragments: list[str]) -> list[bytes] | None:
        """The ids of fragments that are encoded as one text, with a special token between any two.

        That takes half the time of as many calls. ``None`` if the special tokens found would not be just those put in.
        """
        if self.separator is None:
            return None
        joined, between = self.separator["content"].join(fragments), len(fragments) - 1
        if joined.count(self.separator["content"]) != between:
            return None
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(ids == self.separator["id"])
        if len(ends) != between:
            return None
        packed, starts = ids.tobytes(), [0, *(4 * ends + 4).tolist()]
        return [packed[a:b] for a, b in zip(starts, [*(4 * ends).tolist(), len(packed)], strict=True)]

    def encoded_singly(self, fragments: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(fragments, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file in the format of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(df: DataFrame, tokenizer_json: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    The ids are those that the tokenizer gives for the text in one piece, without special tokens
    of its own. A null or empty text has none.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = FragmentEncoder(shared.value)
        for texts in in_parts(batches):
            yield pa.array(encoder.encode([t or "" for t in texts.to_pylist()]), pa.binary())

    return df.withColumn(into, F.arrow_udf(encode, "binary")(F.col(text)))


def decoded(tokenizer: Tokenizer, packed: Iterable[bytes]) -> pa.Array:
    """The text of each document's packed token ids, special tokens included."""
    ids = (np.frombuffer(p, "<u4").tolist() for p in packed)
    return pa.array([tokenizer.decode(i, skip_special_tokens=False) for i in ids], pa.string())


def decode_texts(df: DataFrame, tokenizer_json: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that the tokenizer gives for packed token ids, special tokens included. Null counts as no ids."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(shared.value)
        for packed in batches:
            yield decoded(tokenizer, (p or b"" for p in packed.to_pylist()))

    return df.withColumn(into, F.arrow_udf(decode, "string")(F.col(ids)))


def encode_and_decode(
    df: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids", into: str = "decoded"
) -> DataFrame:
    """Add what ``encode_texts`` and ``decode_texts`` add, in one step with one tokenizer for each core."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = FragmentEncoder(shared.value)
        for texts in in_parts(batches):
            packed = encoder.encode([t or "" for t in texts.to_pylist()])
            yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), decoded(encoder.tokenizer, packed)], ["ids", "text"])

    coded = df.withColumn("_coded", F.arrow_udf(both, "ids binary, text string")(F.col(text)))
    return coded.withColumns({ids: F.col("_coded.ids"), into: F.col("_coded.text")}).drop("_coded")
